-- uses: scope_rule_results
SELECT system_key, freelancer_id, business_unit, engagement_status, agreement_type,
       (agreement_type = 'Undefined')::INT AS via_fallback
FROM scope_rule_results
WHERE employer_ok AND worker_type_ok AND engagement_ok AND entity_ok AND hub_ok AND agreement_ok
