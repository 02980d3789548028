-- Each freelancer with each enabled account that one of their HR files links for invoicing.
SELECT DISTINCT r.freelancer_id, b.*
FROM internal_records r
JOIN record_links l USING (internal_record_id)
JOIN bank_details b USING (bank_information_id)
WHERE r.freelancer_id IS NOT NULL AND coalesce(b.is_disabled, 0) = 0
  AND l.bank_type_code IN (SELECT code FROM lookups WHERE list_name = 'bank_type' AND label = 'Invoices')
