-- uses: current_invoices
SELECT currency_id, date_trunc('month', payment_date)::DATE AS month_start, count(*) AS paid,
       count(*) FILTER (payment_date::DATE > due_date::DATE) AS paid_late,
       avg((payment_date::DATE > due_date::DATE)::INT) AS late_share,
       avg(payment_date::DATE - received_date::DATE) AS mean_days,
       median(payment_date::DATE - received_date::DATE) AS median_days
FROM current_invoices
WHERE payment_date IS NOT NULL
GROUP BY ALL
