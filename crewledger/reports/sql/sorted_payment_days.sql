-- uses: current_invoices
SELECT currency_id, year(payment_date) AS payment_year,
       list_sort(list(payment_date::DATE - received_date::DATE)) AS days
FROM current_invoices
WHERE payment_date IS NOT NULL AND received_date IS NOT NULL
GROUP BY currency_id, payment_year
