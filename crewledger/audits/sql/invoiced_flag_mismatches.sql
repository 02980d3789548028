WITH logged AS (
    SELECT freelancer_id, count(DISTINCT log_id) AS log_entries
    FROM portal_log WHERE log_name = 'invoices' GROUP BY freelancer_id
), sent AS (
    SELECT freelancer_id, count(DISTINCT portal_invoice_id) AS invoices_sent
    FROM portal_invoices WHERE is_draft IS DISTINCT FROM 1 GROUP BY freelancer_id
)
SELECT freelancer_id, log_entries, 0::BIGINT AS invoices_sent, 'flag_without_invoice' AS finding
FROM logged ANTI JOIN sent USING (freelancer_id) WHERE freelancer_id IS NOT NULL
UNION ALL
SELECT freelancer_id, 0, invoices_sent, 'invoice_without_flag'
FROM sent ANTI JOIN logged USING (freelancer_id) WHERE freelancer_id IS NOT NULL
