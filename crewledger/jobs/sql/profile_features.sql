-- uses: master_scope, latest_bank_account, latest_billing_address, compliance_document_flags
SELECT s.freelancer_id, bank_name, bic, iban, banking_system, address_line, zip_code, city, country,
       ifnull(has_incorporation_doc, 0) AS has_incorporation_doc,
       ifnull(has_bank_verification_doc, 0) AS has_bank_verification_doc
FROM master_scope s
LEFT JOIN latest_bank_account USING (freelancer_id)
LEFT JOIN latest_billing_address USING (freelancer_id)
LEFT JOIN compliance_document_flags USING (freelancer_id)
