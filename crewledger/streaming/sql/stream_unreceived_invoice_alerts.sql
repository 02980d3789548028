-- uses: mapped_invoices, invoice_pairs
SELECT portal_invoice_id, freelancer_id, created_date + INTERVAL 168 HOUR AS deadline,
       min(received_date) AS first_received
FROM mapped_invoices
LEFT JOIN invoice_pairs USING (portal_invoice_id)
WHERE is_submitted AND deadline < (SELECT max(created_date) FROM portal_invoices)
GROUP BY ALL
HAVING (first_received <= deadline) IS NOT TRUE
