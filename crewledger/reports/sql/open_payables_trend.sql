WITH month_ends AS (
    SELECT DISTINCT ON (invoice_id, month_start) month_start::DATE AS month_start, e.*
    FROM erp_invoices e,
         range(date_trunc('month', valid_from), TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) months(month_start)
    WHERE invoice_id IS NOT NULL
    ORDER BY invoice_id, month_start, valid_from DESC, history_key DESC
)
SELECT currency_id, month_start, count(*) AS open_invoices,
       coalesce(sum(total_amount_incl_tax), 0)::DECIMAL(29, 4) AS amount_open,
       coalesce(sum(total_amount_incl_tax) FILTER (due_date < month_start + INTERVAL 1 MONTH), 0)::DECIMAL(29, 4)
           AS amount_overdue
FROM month_ends
WHERE payment_date IS NULL
  AND NOT EXISTS (FROM lookups WHERE list_name = 't_ord_invoice' AND code = status_code
                                 AND label IN ('Paid', 'Rejected', 'Cancelled'))
GROUP BY currency_id, month_start
