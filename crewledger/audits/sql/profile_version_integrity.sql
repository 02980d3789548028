WITH versions AS (
    SELECT *, coalesce(active_end_time, 'infinity') AS ends, (active_start_time <= ends) IS TRUE AS is_valid
    FROM worker_profiles
    WHERE freelancer_id IS NOT NULL
), reached AS (
    SELECT *, max(ends) OVER (PARTITION BY freelancer_id, is_valid ORDER BY active_start_time, system_key
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM versions
)
SELECT freelancer_id, count(*) AS versions, count(*) FILTER (is_active = 1) AS active_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND active_start_time > reach) AS gap_rows,
       count(*) FILTER (is_valid AND active_start_time < reach) AS overlap_rows
FROM reached
GROUP BY freelancer_id
HAVING active_rows > 1 OR invalid_rows + gap_rows + overlap_rows > 0
