-- uses: mapped_invoices, invoice_pairs
WITH entries AS (
    SELECT freelancer_id, created_date AS dated, log_id FROM portal_log WHERE log_name = 'timesheets'
    UNION BY NAME
    SELECT freelancer_id, invoice_date AS dated, portal_invoice_id,
           portal_invoice_id IN (SELECT portal_invoice_id FROM invoice_pairs WHERE active = 1) AS in_erp
    FROM mapped_invoices
    WHERE is_submitted
), months AS (
    SELECT freelancer_id, date_trunc('month', dated)::DATE AS month_start, count(log_id) AS timesheets,
           count(portal_invoice_id) AS invoices, count(*) FILTER (in_erp) AS invoices_in_erp
    FROM entries
    WHERE freelancer_id IS NOT NULL AND dated IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN invoices = 0 THEN 'not_invoiced' WHEN timesheets = 0 THEN 'no_activity'
               WHEN invoices_in_erp < invoices THEN 'missing_in_erp' ELSE 'ok' END AS finding
FROM months
