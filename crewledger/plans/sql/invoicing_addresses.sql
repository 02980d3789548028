-- Each worker known to HR with each address that one of their files links for invoicing.
SELECT DISTINCT r.freelancer_id, a.*,
       EXISTS (FROM lookups WHERE list_name = 'city' AND code = a.city_code) AS has_city,
       EXISTS (FROM lookups WHERE list_name = 'country' AND code = a.country_code) AS has_country
FROM internal_records r
JOIN record_links l USING (internal_record_id)
JOIN addresses a USING (address_id)
WHERE r.freelancer_id IN (SELECT freelancer_id FROM hr_workers)
  AND l.address_type_code IN (SELECT code FROM lookups WHERE list_name = 'address_type' AND label = 'Invoicing')
