-- uses: approver_paths
WITH ends AS (
    SELECT DISTINCT ON (freelancer_id) *, list_position(visited, next_id) AS loop_entry
    FROM approver_paths
    ORDER BY freelancer_id, steps DESC
)
SELECT freelancer_id,
       CASE WHEN next_id IS NULL THEN 'top' WHEN loop_entry = 1 THEN 'in_loop' WHEN loop_entry > 1 THEN 'below_loop'
            ELSE 'unknown_approver' END AS ending,
       if(loop_entry > 0, list_min(visited[loop_entry:]), reached) AS end_id,
       if(loop_entry > 0, loop_entry - 1, steps)::INT AS depth
FROM ends
