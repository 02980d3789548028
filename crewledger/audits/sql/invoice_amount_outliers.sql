-- uses: current_invoices
WITH invoices AS (
    SELECT invoice_id, supplier_id, currency_id, total_amount_excl_tax AS amount_net, count(*) OVER same AS peers,
           median(total_amount_excl_tax::DECIMAL(30, 5)) OVER same AS middle
    FROM current_invoices
    WHERE supplier_id IS NOT NULL AND currency_id IS NOT NULL AND total_amount_excl_tax > 0
    WINDOW same AS (PARTITION BY supplier_id, currency_id)
)
SELECT * EXCLUDE (middle), middle::DOUBLE AS median_net, amount_net::DOUBLE / middle::DOUBLE AS ratio
FROM invoices
WHERE peers >= 5 AND amount_net > 3 * middle
