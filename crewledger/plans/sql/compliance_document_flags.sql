SELECT d.freelancer_id,
       bool_or(c.label IS NOT DISTINCT FROM 'Incorporation')::INT AS has_incorporation_doc,
       bool_or(d.category_code = 20)::INT AS has_bank_verification_doc
FROM portal_log d, lookups c
WHERE d.log_name = 'compliance_docs' AND d.is_disabled = 0
  AND c.list_name = 'document_category' AND c.code = d.category_code
GROUP BY d.freelancer_id
