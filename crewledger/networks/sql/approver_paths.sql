-- Each person with everyone on their chain of approvers, themselves included, and the steps it takes to get there.
WITH RECURSIVE people AS (
    SELECT freelancer_id, min(approver_id) AS approver_id FROM hr_workers WHERE freelancer_id IS NOT NULL GROUP BY ALL
), paths AS (
    SELECT freelancer_id, freelancer_id AS reached, approver_id AS next_id, [freelancer_id] AS visited FROM people
    UNION ALL
    SELECT paths.freelancer_id, p.freelancer_id, p.approver_id, list_append(visited, p.freelancer_id)
    FROM paths
    JOIN people p ON p.freelancer_id = next_id
    WHERE NOT list_contains(visited, next_id)
)
SELECT *, len(visited) - 1 AS steps FROM paths
