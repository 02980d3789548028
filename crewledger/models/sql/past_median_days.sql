-- The median days from receipt to payment, as known at the start of 2025.
SELECT median(days) AS median_days
FROM (SELECT min(payment_date)::DATE - first(received_date ORDER BY valid_from, history_key)::DATE AS days
      FROM erp_invoices
      WHERE invoice_id IS NOT NULL AND valid_from < TIMESTAMP '2025-01-01'
      GROUP BY invoice_id)
