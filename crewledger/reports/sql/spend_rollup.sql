-- uses: claimed_invoices
WITH in_unit AS (
    SELECT *, year(received_date)::INT AS received_year,
           (SELECT last(business_unit ORDER BY system_key) FROM worker_profiles w
            WHERE w.freelancer_id = c.freelancer_id AND is_active = 1) AS business_unit
    FROM claimed_invoices c
), in_region AS (
    SELECT *, (SELECT min(region) FROM business_units WHERE business_unit_code = business_unit) AS region FROM in_unit
)
SELECT currency_id, received_year,
       CASE grouping(region, business_unit) WHEN 0 THEN 'unit' WHEN 1 THEN 'region' ELSE 'total' END AS rollup_level,
       region, business_unit, count(*) AS invoices, count(DISTINCT freelancer_id) AS freelancers,
       sum(coalesce(total_amount_excl_tax, 0))::DECIMAL(29, 4) AS amount_net,
       sum(coalesce(total_amount_incl_tax, 0))::DECIMAL(29, 4) AS amount_gross
FROM in_region
GROUP BY currency_id, received_year, ROLLUP (region, business_unit)
