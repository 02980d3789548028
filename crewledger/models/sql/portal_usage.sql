SELECT freelancer_id,
       count(DISTINCT log_id) FILTER (log_name = 'timesheets') AS timesheets,
       count(DISTINCT log_id) FILTER (log_name = 'invoices') AS invoices,
       count(DISTINCT log_id) FILTER (log_name = 'documents') AS documents,
       count(DISTINCT log_id) FILTER (log_name = 'notifications') AS notifications
FROM portal_log
WHERE freelancer_id IS NOT NULL
GROUP BY freelancer_id
