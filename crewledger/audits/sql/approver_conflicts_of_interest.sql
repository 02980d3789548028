-- uses: personal_details, mapped_invoices
WITH people AS (
    SELECT freelancer_id, min(approver_id) AS approver_id FROM hr_workers GROUP BY freelancer_id
), in_common AS (
    SELECT freelancer_id, kind, detail FROM personal_details
    INTERSECT
    SELECT p.freelancer_id, kind, detail
    FROM people p JOIN personal_details d ON d.freelancer_id = p.approver_id
)
SELECT freelancer_id, approver_id,
       if(freelancer_id = approver_id, 'self_approval',
          (SELECT string_agg(DISTINCT kind, ',' ORDER BY kind) FROM in_common c
           WHERE c.freelancer_id = p.freelancer_id)) AS conflicts,
       (SELECT count(*) FROM mapped_invoices i WHERE i.freelancer_id = p.freelancer_id AND is_submitted)
           AS invoices_sent
FROM people p
WHERE conflicts IS NOT NULL
