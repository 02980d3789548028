-- uses: freelancer_master, profile_features, invoice_reconciliation
SELECT 'freelancer_master' AS output_name, count(*) AS row_count, count(DISTINCT freelancer_id) AS freelancer_count
FROM freelancer_master
UNION ALL
SELECT 'profile_features', count(*), count(DISTINCT freelancer_id) FROM profile_features
UNION ALL
SELECT 'invoice_reconciliation', count(*), count(DISTINCT freelancer_id) FROM invoice_reconciliation
