-- Each freelancer's bank accounts, personal mailboxes and ERP suppliers, in the form in which they are compared.
SELECT *
FROM (
    SELECT freelancer_id, 'bank_account' AS kind, upper(regexp_replace(iban, '[^A-Za-z0-9]', '', 'g')) AS detail
    FROM internal_records JOIN record_links USING (internal_record_id) JOIN bank_details USING (bank_information_id)
    UNION
    SELECT freelancer_id, 'mailbox', lower(trim(personal_email, ' '))
    FROM hr_workers JOIN applicants USING (internal_profile_id)
    UNION
    SELECT freelancer_id, 'supplier', erp_supplier_id::VARCHAR FROM portal_log WHERE log_name = 'erp_supplier'
)
WHERE freelancer_id IS NOT NULL AND detail <> ''
