-- uses: master_scope, portal_presence_flags
WITH people AS (
    SELECT DISTINCT ON (freelancer_id) business_unit, is_invoiced,
           concat(is_tos_accepted, are_compliance_docs_submitted, is_erp_requested, is_erp_synced, is_activity_logged,
                  is_invoiced) AS steps
    FROM master_scope
    LEFT JOIN portal_presence_flags USING (freelancer_id)
    WHERE freelancer_id IS NOT NULL
    ORDER BY freelancer_id, system_key DESC
)
SELECT business_unit, count(*) AS freelancers, count(*) FILTER (steps LIKE '1%') AS terms_accepted,
       count(*) FILTER (steps LIKE '11%') AS documents_submitted,
       count(*) FILTER (steps LIKE '111%') AS supplier_requested,
       count(*) FILTER (steps LIKE '1111%') AS supplier_synced,
       count(*) FILTER (steps LIKE '11111%') AS activity_logged, count(*) FILTER (steps = '111111') AS invoiced,
       count(*) FILTER (is_invoiced = 1 AND steps <> '111111') AS invoiced_with_gaps
FROM people
GROUP BY business_unit
