-- uses: current_invoices
WITH owed AS (
    SELECT *, total_amount_incl_tax AS amount
    FROM current_invoices
    WHERE supplier_id IS NOT NULL AND currency_id IS NOT NULL AND received_date IS NOT NULL AND amount IS NOT NULL
      AND NOT EXISTS (FROM lookups WHERE list_name = 't_ord_invoice' AND code = status_code
                                     AND label IN ('Rejected', 'Cancelled'))
), entries AS (
    SELECT supplier_id, currency_id, date_trunc('month', received_date)::DATE AS month_start, amount AS due, 0 AS out
    FROM owed
    UNION ALL
    SELECT supplier_id, currency_id, date_trunc('month', payment_date)::DATE, 0, amount
    FROM owed
    WHERE payment_date IS NOT NULL
)
SELECT supplier_id, currency_id, month_start, sum(due)::DECIMAL(29, 4) AS received, sum(out)::DECIMAL(29, 4) AS paid,
       (sum(sum(due - out)) OVER (PARTITION BY supplier_id, currency_id ORDER BY month_start))::DECIMAL(29, 4)
           AS balance
FROM entries
GROUP BY supplier_id, currency_id, month_start
