-- uses: mapped_invoices
WITH keyed AS (
    SELECT *, lower(trim(erp_invoice_number, ' ')) AS number_key FROM mapped_invoices
)
SELECT portal_invoice_id, first_value(portal_invoice_id) OVER submissions AS original_invoice_id, freelancer_id,
       number_key, (created_date::DATE - (first_value(created_date) OVER submissions)::DATE)::INT AS days_after
FROM keyed
WHERE is_submitted AND freelancer_id IS NOT NULL AND number_key <> ''
WINDOW submissions AS (PARTITION BY freelancer_id, number_key ORDER BY created_date NULLS LAST, portal_invoice_id)
QUALIFY portal_invoice_id <> original_invoice_id
