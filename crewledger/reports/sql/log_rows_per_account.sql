SELECT log_name, freelancer_id, count(*) AS own_rows, (sum(count(*)) OVER (PARTITION BY log_name))::BIGINT AS log_rows
FROM portal_log
WHERE freelancer_id IS NOT NULL
GROUP BY log_name, freelancer_id
