-- uses: current_invoices
WITH suppliers AS (
    SELECT currency_id, year(payment_date)::INT AS payment_year, supplier_id, count(*) AS invoices,
           sum(total_amount_incl_tax)::DECIMAL(29, 4) AS amount_gross
    FROM current_invoices
    WHERE payment_date IS NOT NULL AND supplier_id IS NOT NULL AND currency_id IS NOT NULL
      AND total_amount_incl_tax IS NOT NULL
    GROUP BY ALL
)
SELECT currency_id, payment_year, (row_number() OVER (market ORDER BY amount_gross DESC, supplier_id))::INT AS place,
       supplier_id, invoices, amount_gross,
       amount_gross::DOUBLE / nullif(sum(amount_gross) OVER market, 0)::DOUBLE AS amount_share
FROM suppliers
WINDOW market AS (PARTITION BY currency_id, payment_year)
QUALIFY place <= 10
