-- uses: invoicing_addresses
SELECT DISTINCT ON (freelancer_id) freelancer_id, address_id, street_line AS address_line, zip_code,
       (SELECT min(label) FROM lookups WHERE list_name = 'city' AND code = city_code) AS city,
       (SELECT min(label) FROM lookups WHERE list_name = 'country' AND code = country_code) AS country
FROM invoicing_addresses
WHERE has_city AND has_country
ORDER BY freelancer_id, address_id DESC
