-- uses: profile_features, mapped_invoices
WITH checked AS (
    SELECT DISTINCT freelancer_id,
           concat_ws(',',
               if(freelancer_id IN (SELECT freelancer_id FROM portal_log WHERE log_name = 'terms' AND is_accepted = 1),
                  NULL, 'terms'),
               if(freelancer_id IN (SELECT freelancer_id FROM portal_log
                                    WHERE log_name = 'erp_supplier' AND erp_supplier_id IS NOT NULL),
                  NULL, 'supplier'),
               if(trim(iban, ' ') <> '', NULL, 'iban'),
               if(trim(address_line, ' ') <> '', NULL, 'address'),
               if(has_incorporation_doc = 1, NULL, 'incorporation'),
               if(has_bank_verification_doc = 1, NULL, 'bank_verification')) AS missing_items
    FROM profile_features
    WHERE freelancer_id IS NOT NULL
)
SELECT freelancer_id, missing_items, len(string_split(missing_items, ','))::INT AS missing_count,
       (SELECT count(*) FROM mapped_invoices p WHERE p.freelancer_id = c.freelancer_id AND is_submitted)
           AS invoices_sent
FROM checked c
WHERE missing_items <> ''
