SELECT created_date::DATE AS log_day, log_name, count(DISTINCT log_id) AS entries,
       count(DISTINCT freelancer_id) AS freelancers,
       count(DISTINCT log_id) FILTER (freelancer_id IS NULL) AS entries_without_freelancer
FROM portal_log
WHERE created_date IS NOT NULL
GROUP BY ALL
