WITH invoices AS (
    SELECT invoice_id, count(*) AS versions, count(*) FILTER (active = 1) AS active_rows,
           last(history_key ORDER BY valid_from NULLS FIRST, history_key) AS latest_history_key,
           max(history_key) FILTER (active = 1) AS active_key
    FROM erp_invoices
    WHERE invoice_id IS NOT NULL
    GROUP BY invoice_id
)
SELECT invoice_id,
       CASE active_rows WHEN 0 THEN 'none_active' WHEN 1 THEN 'stale_active' ELSE 'several_active' END AS problem,
       versions, active_rows, latest_history_key
FROM invoices
WHERE active_rows <> 1 OR active_key <> latest_history_key
