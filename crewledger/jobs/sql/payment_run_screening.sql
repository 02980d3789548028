-- uses: current_invoices, supplier_mapping, profile_features, payment_readiness, iban_validation
WITH sums AS (
    SELECT supplier_id, currency_id, count(*) AS invoices,
           coalesce(sum(total_amount_incl_tax), 0)::DECIMAL(29, 4) AS amount_gross, min(due_date) AS first_due_date,
           count(total_amount_incl_tax) AS amounts
    FROM current_invoices
    WHERE payment_date IS NULL AND status_code IN (SELECT code FROM lookups WHERE list_name = 't_ord_invoice'
                                                   AND label IN ('Approved', 'Scheduled'))
    GROUP BY ALL
), payees AS (
    SELECT supplier_id, count(*) AS payees, if(payees = 1, min(freelancer_id), NULL) AS freelancer_id
    FROM supplier_mapping
    WHERE supplier_mapping.freelancer_id IS NOT NULL
    GROUP BY supplier_id
), valid_ibans AS (
    SELECT iban FROM bank_details JOIN iban_validation USING (bank_information_id) WHERE verdict = 'valid'
)
SELECT sums.* EXCLUDE (amounts), p.freelancer_id, f.iban,
       CASE WHEN payees IS NULL THEN 'no_payee'
            WHEN payees > 1 THEN 'several_payees'
            WHEN f.freelancer_id IS NULL THEN 'out_of_scope'
            WHEN f.freelancer_id IN (SELECT freelancer_id FROM payment_readiness) THEN 'not_ready'
            WHEN f.iban NOT IN (FROM valid_ibans) THEN 'bad_iban'
            WHEN currency_id IS NULL OR amounts < invoices THEN 'incomplete'
            WHEN amount_gross <= 0 THEN 'nothing_owed'
            ELSE 'release' END AS decision
FROM sums
LEFT JOIN payees p USING (supplier_id)
LEFT JOIN (SELECT DISTINCT freelancer_id, iban FROM profile_features) f ON f.freelancer_id = p.freelancer_id
