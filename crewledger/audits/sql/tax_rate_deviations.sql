-- uses: current_invoices
WITH rated AS (
    SELECT invoice_id, supplier_id, currency_id, total_amount_excl_tax AS amount_net,
           total_amount_incl_tax AS amount_gross,
           floor(amount_gross::DOUBLE / nullif(amount_net, 0)::DOUBLE * 100 - 99.5)::BIGINT AS tax_percent
    FROM current_invoices
), usual AS (
    SELECT DISTINCT ON (supplier_id, currency_id) supplier_id, currency_id, tax_percent AS usual_percent,
           count(*) AS usual_invoices
    FROM rated
    WHERE tax_percent IS NOT NULL
    GROUP BY supplier_id, currency_id, tax_percent
    HAVING usual_invoices >= 3
    ORDER BY supplier_id, currency_id, usual_invoices DESC, usual_percent DESC
)
SELECT rated.*, usual_percent, usual_invoices,
       CASE WHEN if(amount_net < 0, amount_gross > amount_net, amount_gross < amount_net) THEN 'gross_below_net'
            WHEN amount_net = 0 AND amount_gross > 0 THEN 'tax_without_net'
            WHEN tax_percent <> usual_percent THEN 'unusual_rate' END AS finding
FROM rated
LEFT JOIN usual USING (supplier_id, currency_id)
WHERE finding IS NOT NULL
