WITH worked AS (
    SELECT DISTINCT freelancer_id, date_trunc('month', created_date)::DATE AS month_start
    FROM portal_log
    WHERE log_name = 'timesheets' AND freelancer_id IS NOT NULL AND created_date IS NOT NULL
), starters AS (
    SELECT freelancer_id, min(month_start) AS first_month FROM worked GROUP BY freelancer_id
), cohorts AS (
    SELECT first_month, count(*) AS size FROM starters GROUP BY first_month
)
SELECT first_month, date_diff('month', first_month, month_start)::INT AS months_later, count(*) AS freelancers,
       count(*) / any_value(size) AS cohort_share
FROM worked
JOIN starters USING (freelancer_id)
JOIN cohorts USING (first_month)
GROUP BY first_month, months_later
