-- uses: invoicing_accounts
SELECT DISTINCT ON (freelancer_id) freelancer_id, bank_information_id, bank_name, bic, iban, s.label AS banking_system
FROM invoicing_accounts a
JOIN lookups s ON s.list_name = 'banking_system' AND s.code = a.system_code
WHERE freelancer_id IN (SELECT freelancer_id FROM hr_workers)
ORDER BY freelancer_id, bank_information_id DESC, s.label NULLS LAST
