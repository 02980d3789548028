-- uses: invoicing_accounts
SELECT upper(regexp_replace(iban, '[^A-Za-z0-9]', '', 'g')) AS iban_key, count(DISTINCT freelancer_id) AS freelancers,
       count(DISTINCT bank_information_id) AS accounts, min(freelancer_id) AS first_freelancer_id
FROM invoicing_accounts
WHERE iban_key <> ''
GROUP BY iban_key
HAVING freelancers > 1
