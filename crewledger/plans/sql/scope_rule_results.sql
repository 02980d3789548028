-- uses: latest_valid_agreement
-- Each active profile row with the outcome of every scope rule.
SELECT p.*,
       (employed_by <> 'INTERNAL_SELF_EMP') IS TRUE AS employer_ok,
       (worker_type = 'Consultant') IS TRUE AS worker_type_ok,
       (engagement_status IN ('Active', 'Offboarding', 'Recruited')) IS TRUE AS engagement_ok,
       EXISTS (FROM business_units WHERE business_unit_code = p.business_unit AND is_active_entity = 1) AS entity_ok,
       -- The business units that are authorized by default.
       (business_unit IN ('EU_CZ', 'EU_PL', 'EU_TR', 'EU_HR', 'EU_FR', 'EU_CH', 'EU_GR', 'EU_UK',
                          'LATAM_BR', 'LATAM_BR_CUR', 'LATAM_BR_RIO',
                          'APAC_CN', 'APAC_WHN', 'APAC_SGP', 'APAC_MY', 'APAC_VN', 'APAC_JPN', 'APAC_THAI')
       ) IS TRUE AS hub_ok,
       CASE p.agreement_type
           WHEN 'Freelance' THEN true
           WHEN 'Undefined' THEN EXISTS (FROM latest_valid_agreement a
                                         WHERE a.freelancer_id = p.freelancer_id AND a.agreement_type = 'Freelance')
           ELSE false
       END AS agreement_ok
FROM worker_profiles p
WHERE is_active = 1
