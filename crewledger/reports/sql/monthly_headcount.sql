WITH counted AS (
    SELECT instant::DATE AS month_start, business_unit, freelancer_id,
           bool_or(active_start_time <= instant AND coalesce(active_end_time, 'infinity') > instant) AS counts
    FROM worker_profiles,
         generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) months (instant)
    WHERE freelancer_id IS NOT NULL AND active_start_time IS NOT NULL AND worker_type = 'Consultant'
      AND engagement_status IN ('Active', 'Offboarding', 'Recruited')
    GROUP BY ALL
), compared AS (
    SELECT *, lag(counts, 1, false) OVER (PARTITION BY freelancer_id, business_unit ORDER BY month_start) AS did_count
    FROM counted
)
SELECT month_start, business_unit, count(*) FILTER (counts) AS headcount,
       count(*) FILTER (NOT did_count) AS joined, count(*) FILTER (NOT counts) AS departed
FROM compared
WHERE counts OR did_count
GROUP BY ALL
