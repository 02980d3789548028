-- uses: activity_invoice_months
WITH unbilled AS (
    SELECT *, month_start - to_months((row_number() OVER (PARTITION BY freelancer_id ORDER BY month_start))::INT) AS run
    FROM activity_invoice_months
    WHERE finding = 'not_invoiced'
)
SELECT freelancer_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS month_count,
       sum(timesheets)::BIGINT AS timesheets
FROM unbilled
GROUP BY freelancer_id, run
HAVING count(*) > 1
