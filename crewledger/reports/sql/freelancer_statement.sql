-- uses: claimed_invoices, settled_invoices
WITH invoices AS (
    SELECT c.*, CASE WHEN is_paid THEN 'paid' WHEN is_void THEN 'closed' ELSE 'open' END AS state
    FROM claimed_invoices c JOIN settled_invoices USING (invoice_id)
)
SELECT freelancer_id, currency_id, count(*) AS invoices, count(*) FILTER (state = 'open') AS open_invoices,
       coalesce(sum(total_amount_incl_tax) FILTER (state = 'paid'), 0)::DECIMAL(29, 4) AS amount_paid,
       coalesce(sum(total_amount_incl_tax) FILTER (state = 'open'), 0)::DECIMAL(29, 4) AS amount_open,
       coalesce(sum(total_amount_incl_tax) FILTER (state = 'closed'), 0)::DECIMAL(29, 4) AS amount_closed_unpaid,
       max(payment_date) AS last_payment_date, min(due_date) FILTER (state = 'open') AS next_due_date
FROM invoices
GROUP BY ALL
