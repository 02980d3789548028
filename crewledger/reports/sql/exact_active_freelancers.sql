WITH visits AS (
    SELECT DISTINCT log_name, date_trunc('month', created_date)::DATE AS month_start, freelancer_id
    FROM portal_log
    WHERE freelancer_id IS NOT NULL
)
SELECT m.log_name, m.month_start, count(*) FILTER (v.month_start = m.month_start) AS freelancers,
       count(DISTINCT v.freelancer_id) AS freelancers_12m
FROM (SELECT DISTINCT log_name, month_start FROM visits) m
JOIN visits v ON v.log_name = m.log_name AND date_diff('month', v.month_start, m.month_start) BETWEEN 0 AND 11
GROUP BY m.log_name, m.month_start
