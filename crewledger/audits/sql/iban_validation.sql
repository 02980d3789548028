WITH accounts AS (
    SELECT DISTINCT bank_information_id,
           translate(replace(iban, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS iban_clean,
           [ascii(c) - if(c < 'A', 48, 55) FOR c IN string_split(iban_clean[5:] || iban_clean[:4], '')] AS numbers
    FROM bank_details
)
SELECT bank_information_id, iban_clean,
       CASE WHEN coalesce(iban_clean, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(iban_clean, '[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}') THEN 'bad_format'
            WHEN list_reduce(numbers, lambda rest, n: (rest * if(n < 10, 10, 100) + n) % 97) <> 1 THEN 'bad_checksum'
            ELSE 'valid' END AS verdict
FROM accounts
