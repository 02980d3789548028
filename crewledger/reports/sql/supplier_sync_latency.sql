WITH requests AS (
    SELECT freelancer_id, min(created_date) AS requested_at
    FROM portal_log
    WHERE log_name = 'supplier_request' AND freelancer_id IS NOT NULL AND created_date IS NOT NULL
    GROUP BY freelancer_id
), waits AS (
    SELECT requested_at, date_diff('microsecond', requested_at, min(s.created_date)) / 86400e6 AS days
    FROM requests r
    LEFT JOIN portal_log s
           ON s.log_name = 'erp_supplier' AND s.freelancer_id = r.freelancer_id AND s.created_date >= requested_at
    GROUP BY r.freelancer_id, requested_at
)
SELECT date_trunc('month', requested_at)::DATE AS month_start, count(*) AS requested, count(days) AS synced,
       count(*) - count(days) AS waiting, median(days) AS median_days, max(days) AS max_days
FROM waits
GROUP BY ALL
