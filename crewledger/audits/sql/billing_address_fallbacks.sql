-- uses: invoicing_addresses
SELECT freelancer_id, address_id AS newest_address_id,
       CASE WHEN has_city THEN 'country' WHEN has_country THEN 'city' ELSE 'both' END AS missing,
       max(address_id) FILTER (has_city AND has_country) OVER person AS used_address_id
FROM invoicing_addresses
WINDOW person AS (PARTITION BY freelancer_id)
QUALIFY address_id = max(address_id) OVER person AND NOT (has_city AND has_country)
