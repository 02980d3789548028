-- uses: freelancer_master
WITH counted AS (
    SELECT freelancer_id, count(*) AS master_rows, count(DISTINCT system_key) AS profile_rows,
           (SELECT count(*) FROM hr_workers h WHERE h.freelancer_id = m.freelancer_id) AS hr_rows
    FROM freelancer_master m
    GROUP BY freelancer_id
)
SELECT *, CASE WHEN profile_rows > 1 THEN 'profiles' WHEN hr_rows > 1 THEN 'hr_workers' ELSE 'lookup' END AS cause
FROM counted
WHERE master_rows > 1
