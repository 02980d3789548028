WITH numbers AS (
    SELECT freelancer_id, lower(trim(erp_invoice_number, ' ')) AS whole,
           regexp_extract(whole, '(?s)^(.*?)(\d{1,18})(\D*)$', ['head', 'digits', 'tail']) AS at_end,
           regexp_extract(whole, '(?s)^(.*?)(\d{1,18})(\D+(?:19|20)\d\d\D*)$', ['head', 'digits', 'tail'])
               AS before_year
    FROM portal_invoices
    WHERE freelancer_id IS NOT NULL AND regexp_matches(whole, '\d')
), readings AS (
    SELECT freelancer_id,
           if(bool_and(before_year.digits <> '') OVER (PARTITION BY freelancer_id, at_end.head || '#' || at_end.tail),
              before_year, at_end) AS reading
    FROM numbers
), counters AS (
    SELECT DISTINCT freelancer_id, reading.head || '#' || reading.tail AS series, reading.digits::BIGINT AS counter
    FROM readings
)
SELECT freelancer_id, series, counter + 1 AS first_missing,
       lead(counter) OVER (PARTITION BY freelancer_id, series ORDER BY counter) - 1 AS last_missing,
       last_missing - counter AS missing_invoices
FROM counters
QUALIFY missing_invoices > 0
