-- uses: freelancer_master, profile_features
SELECT m.*, f.* EXCLUDE (freelancer_id)
FROM freelancer_master m
JOIN profile_features f ON f.freelancer_id = m.freelancer_id
WHERE m.freelancer_id IN (SELECT freelancer_id FROM freelancer_master GROUP BY freelancer_id HAVING count(*) = 1)
