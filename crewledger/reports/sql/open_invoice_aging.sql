-- uses: current_invoices
SELECT currency_id,
       CASE WHEN overdue > 90 THEN 'over_90' WHEN overdue > 60 THEN '61_90' WHEN overdue > 30 THEN '31_60'
            WHEN overdue > 0 THEN '1_30' WHEN overdue <= 0 THEN 'not_due' ELSE 'no_due_date' END AS age_band,
       count(*) AS invoices, count(DISTINCT supplier_id) AS suppliers,
       sum(coalesce(total_amount_incl_tax, 0))::DECIMAL(29, 4) AS amount_gross
FROM (SELECT *, DATE '2026-01-01' - due_date::DATE AS overdue FROM current_invoices)
WHERE payment_date IS NULL
  AND NOT EXISTS (FROM lookups WHERE list_name = 't_ord_invoice' AND code = status_code
                                 AND label IN ('Paid', 'Rejected', 'Cancelled'))
GROUP BY ALL
