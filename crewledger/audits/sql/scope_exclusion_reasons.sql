-- uses: scope_rule_results
SELECT system_key, freelancer_id, business_unit,
       CASE false WHEN employer_ok THEN 'employer' WHEN worker_type_ok THEN 'worker_type'
                  WHEN engagement_ok THEN 'engagement' WHEN entity_ok THEN 'entity'
                  WHEN hub_ok THEN 'hub' WHEN agreement_ok THEN 'agreement' END AS reason,
       6 - (employer_ok::INT + worker_type_ok::INT + engagement_ok::INT + entity_ok::INT + hub_ok::INT
            + agreement_ok::INT) AS failed_rules
FROM scope_rule_results
WHERE failed_rules > 0
