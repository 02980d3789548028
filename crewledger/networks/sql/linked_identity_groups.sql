-- uses: personal_details
WITH RECURSIVE to_smallest AS (
    SELECT freelancer_id, min(freelancer_id) OVER (PARTITION BY kind, detail) AS other FROM personal_details
), links AS (
    FROM to_smallest UNION SELECT other, freelancer_id FROM to_smallest
), reached AS (
    -- Only someone without a smaller neighbour can be the smallest of a group.
    SELECT freelancer_id AS origin, freelancer_id FROM links GROUP BY freelancer_id HAVING min(other) = freelancer_id
    UNION
    SELECT origin, other FROM reached JOIN links USING (freelancer_id)
)
SELECT freelancer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY freelancer_id
QUALIFY group_size > 1
