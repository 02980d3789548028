-- uses: approver_paths, mapped_invoices
SELECT reached AS approver_id, count(DISTINCT t.freelancer_id) FILTER (steps = 1) AS direct_reports,
       count(DISTINCT t.freelancer_id) AS team_size, count(portal_invoice_id) AS team_invoices
FROM approver_paths t
LEFT JOIN mapped_invoices p ON p.freelancer_id = t.freelancer_id AND is_submitted
WHERE steps > 0
GROUP BY reached
