-- uses: claimed_invoices
WITH proofs AS (
    SELECT freelancer_id, created_date, 'terms' AS item FROM portal_log WHERE log_name = 'terms' AND is_accepted = 1
    UNION ALL
    SELECT freelancer_id, created_date,
           unnest([if(label = 'Incorporation', 'incorporation', NULL), if(code = 20, 'bank_verification', NULL)])
    FROM portal_log JOIN lookups ON list_name = 'document_category' AND code = category_code
    WHERE log_name = 'compliance_docs' AND is_disabled = 0
)
SELECT invoice_id, i.freelancer_id, payment_date, currency_id, total_amount_incl_tax AS amount_gross,
       concat_ws(',', if(bool_or(item = 'terms'), NULL, 'terms'),
                 if(bool_or(item = 'incorporation'), NULL, 'incorporation'),
                 if(bool_or(item = 'bank_verification'), NULL, 'bank_verification')) AS missing_items
FROM claimed_invoices i
LEFT JOIN proofs p ON p.freelancer_id = i.freelancer_id AND created_date::DATE <= payment_date::DATE
WHERE payment_date IS NOT NULL
GROUP BY ALL
HAVING missing_items <> ''
