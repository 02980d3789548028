WITH stays AS (
    SELECT *
    FROM erp_invoices
    WHERE invoice_id IS NOT NULL AND valid_from IS NOT NULL AND status_code IS NOT NULL
    QUALIFY lag(status_code) OVER (PARTITION BY invoice_id ORDER BY valid_from, history_key)
            IS DISTINCT FROM status_code
), moves AS (
    SELECT invoice_id, status_code AS from_status, lead(status_code) OVER history AS to_status,
           date_diff('microsecond', valid_from, lead(valid_from) OVER history) / 3600e6 AS hours
    FROM stays
    WINDOW history AS (PARTITION BY invoice_id ORDER BY valid_from, history_key)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT invoice_id) AS invoices,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
