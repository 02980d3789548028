-- uses: current_invoices
WITH reasons AS (
    SELECT year(received_date)::INT AS received_year, lower(trim(split_part(rejection_reason, ':', 1), ' ')) AS reason,
           count(*) AS invoices, count(DISTINCT supplier_id) AS suppliers
    FROM current_invoices
    WHERE reason <> ''
    GROUP BY ALL
)
SELECT *, invoices / sum(invoices) OVER (PARTITION BY received_year) AS invoice_share,
       (rank() OVER (PARTITION BY received_year ORDER BY invoices DESC))::INT AS reason_rank
FROM reasons
