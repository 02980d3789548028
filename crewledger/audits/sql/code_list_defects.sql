WITH uses (list_name, code) AS (
    SELECT 't_ord_invoice', status_code FROM erp_invoices
    UNION ALL SELECT 'bank_type', bank_type_code FROM record_links
    UNION ALL SELECT 'address_type', address_type_code FROM record_links
    UNION ALL SELECT 'banking_system', system_code FROM bank_details
    UNION ALL SELECT 'document_category', category_code FROM portal_log
    UNION ALL SELECT 'city', city_code FROM addresses
    UNION ALL SELECT 'country', country_code FROM addresses
)
SELECT list_name, code, source_rows,
       CASE WHEN count(l.code) = 0 THEN 'unlisted' WHEN count(label) = 0 THEN 'unlabelled'
            WHEN min(label) < max(label) THEN 'ambiguous' WHEN count(*) > 1 THEN 'repeated' END AS defect
FROM (SELECT *, count(*) AS source_rows FROM uses WHERE code IS NOT NULL GROUP BY ALL)
LEFT JOIN lookups l USING (list_name, code)
GROUP BY ALL
HAVING defect IS NOT NULL
