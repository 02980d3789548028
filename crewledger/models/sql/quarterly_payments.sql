-- uses: current_invoices
SELECT currency_id, date_trunc('quarter', payment_date)::DATE AS quarter_start, count(*) AS invoices,
       sum(total_amount_incl_tax) AS amount_gross
FROM current_invoices
GROUP BY currency_id, quarter_start
