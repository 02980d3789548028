SELECT freelancer_id, max(erp_supplier_id) AS mapped_supplier_id,
       last(erp_supplier_id ORDER BY created_date NULLS FIRST, erp_supplier_id) AS recent_supplier_id,
       count(DISTINCT erp_supplier_id) AS supplier_count,
       count(*) OVER (PARTITION BY max(erp_supplier_id)) AS freelancers_on_supplier
FROM portal_log
WHERE log_name = 'erp_supplier' AND freelancer_id IS NOT NULL AND erp_supplier_id IS NOT NULL
GROUP BY freelancer_id
QUALIFY mapped_supplier_id <> recent_supplier_id OR freelancers_on_supplier > 1
