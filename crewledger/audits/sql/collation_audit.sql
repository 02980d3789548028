-- Every compared text is listed twice, as it is and folded, and the rules run within each of the two modes.
WITH modes(is_folded) AS (VALUES (false), (true)),
words(rule, word) AS (
    -- The business units that are authorized by default.
    SELECT 'unit', unnest(['EU_CZ', 'EU_PL', 'EU_TR', 'EU_HR', 'EU_FR', 'EU_CH', 'EU_GR', 'EU_UK',
                           'LATAM_BR', 'LATAM_BR_CUR', 'LATAM_BR_RIO',
                           'APAC_CN', 'APAC_WHN', 'APAC_SGP', 'APAC_MY', 'APAC_VN', 'APAC_JPN', 'APAC_THAI'])
    UNION ALL SELECT 'engaged', unnest(['Active', 'Offboarding', 'Recruited'])
    UNION ALL SELECT w, w FROM unnest(['Consultant', 'Freelance', 'Undefined', 'INTERNAL_SELF_EMP',
                                       'Invoices', 'Invoicing', 'Incorporation']) t(w)
), texts(text) AS (
    SELECT unnest([business_unit, worker_type, engagement_status, agreement_type, employed_by]) FROM worker_profiles
    UNION SELECT business_unit_code FROM business_units
    UNION SELECT label FROM lookups
), means AS (
    SELECT is_folded, text, rule, word
    FROM modes, texts, words
    WHERE if(is_folded, lower(rtrim(text, ' ')) = lower(word), text = word)
), agreements AS (
    SELECT DISTINCT ON (is_folded, freelancer_id) is_folded, freelancer_id, agreement_type AS latest
    FROM modes m, worker_profiles
    WHERE agreement_type IS NOT NULL
      AND agreement_type NOT IN (SELECT text FROM means WHERE is_folded = m.is_folded AND rule = 'Undefined')
    ORDER BY active_end_time DESC NULLS LAST, system_key DESC
), codes AS (
    SELECT is_folded, list_name, code, rule FROM lookups JOIN means ON text = label
), links AS (
    FROM internal_records JOIN record_links USING (internal_record_id)
    WHERE freelancer_id IN (SELECT freelancer_id FROM hr_workers)
), passing AS (
    SELECT u.is_folded, 'profile' AS record_kind, system_key AS record_id, p.freelancer_id
    FROM worker_profiles p
    JOIN means u ON u.text = business_unit AND u.rule = 'unit'
    JOIN means b ON b.is_folded = u.is_folded AND b.word = u.word
    JOIN business_units ON business_unit_code = b.text AND is_active_entity = 1
    JOIN means t ON t.is_folded = u.is_folded AND t.text = worker_type AND t.rule = 'Consultant'
    JOIN means s ON s.is_folded = u.is_folded AND s.text = engagement_status AND s.rule = 'engaged'
    JOIN means own ON own.is_folded = u.is_folded AND own.text = agreement_type
    LEFT JOIN agreements a ON a.is_folded = u.is_folded AND a.freelancer_id = p.freelancer_id
    JOIN means f ON f.is_folded = u.is_folded AND f.rule = 'Freelance'
                AND f.text = if(own.rule = 'Undefined', latest, agreement_type)
    LEFT JOIN means e ON e.is_folded = u.is_folded AND e.text = employed_by AND e.rule = 'INTERNAL_SELF_EMP'
    WHERE is_active = 1 AND employed_by IS NOT NULL AND e.text IS NULL
    UNION
    SELECT is_folded, 'account', bank_information_id, freelancer_id
    FROM links JOIN bank_details USING (bank_information_id)
    JOIN codes ON list_name = 'bank_type' AND code = bank_type_code AND rule = 'Invoices'
    WHERE coalesce(is_disabled, 0) = 0 AND system_code IN (SELECT code FROM lookups WHERE list_name = 'banking_system')
    UNION
    SELECT is_folded, 'address', address_id, freelancer_id
    FROM links JOIN addresses USING (address_id)
    JOIN codes ON list_name = 'address_type' AND code = address_type_code AND rule = 'Invoicing'
    WHERE city_code IN (SELECT code FROM lookups WHERE list_name = 'city')
      AND country_code IN (SELECT code FROM lookups WHERE list_name = 'country')
    UNION
    SELECT is_folded, 'document', log_id, freelancer_id
    FROM portal_log JOIN codes ON list_name = 'document_category' AND code = category_code AND rule = 'Incorporation'
    WHERE log_name = 'compliance_docs' AND is_disabled = 0
)
SELECT record_kind, record_id, freelancer_id, if(bool_or(is_folded), 'gained', 'lost') AS effect
FROM passing
GROUP BY ALL
HAVING count(*) = 1
