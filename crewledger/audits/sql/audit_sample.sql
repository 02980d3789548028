-- uses: current_invoices
SELECT invoice_id, currency_id, year(payment_date)::INT AS payment_year,
       (row_number() OVER (stratum ORDER BY sha256('audit:' || invoice_id)))::INT AS draw_no,
       total_amount_incl_tax AS amount_gross, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 25) AS weight
FROM current_invoices
WHERE payment_date IS NOT NULL
WINDOW stratum AS (PARTITION BY currency_id, year(payment_date))
QUALIFY draw_no <= 25
