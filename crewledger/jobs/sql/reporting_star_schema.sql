-- uses: mapped_invoices, invoice_pairs, master_scope
WITH records AS (
    SELECT DISTINCT ON (portal_invoice_id) * FROM invoice_pairs WHERE is_kept ORDER BY history_key DESC
), people AS (
    SELECT freelancer_id, arg_max(business_unit, system_key) AS unit FROM master_scope GROUP BY freelancer_id
), statuses AS (
    SELECT code, min(label) AS label FROM lookups WHERE list_name = 't_ord_invoice' GROUP BY code
)
SELECT portal_invoice_id, history_key, currency_id AS currency,
       if(portal_invoice_id = min(portal_invoice_id) OVER (PARTITION BY history_key), total_amount_incl_tax, NULL)
           AS amount_gross,
       people.freelancer_id, coalesce(unit, 'Unknown') AS business_unit,
       if(code IS NULL, 'Unknown', label) AS status_label,
       invoice_date::DATE AS invoice_day, date_trunc('month', invoice_date)::DATE AS month_start
FROM mapped_invoices p
LEFT JOIN records USING (portal_invoice_id)
LEFT JOIN people ON people.freelancer_id = p.freelancer_id
LEFT JOIN statuses ON code = records.status_code
