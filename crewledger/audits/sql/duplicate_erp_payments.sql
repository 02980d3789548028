-- uses: current_invoices
SELECT supplier_id, upper(regexp_replace(supplier_invoice_number, '[^A-Za-z0-9]', '', 'g')) AS number_key,
       currency_id, total_amount_incl_tax AS amount_gross, count(*) AS payments, min(invoice_id) AS first_invoice_id,
       max(payment_date) AS last_payment_date,
       (sum(total_amount_incl_tax) - max(total_amount_incl_tax))::DECIMAL(29, 4) AS overpaid
FROM current_invoices
WHERE payment_date IS NOT NULL AND supplier_id IS NOT NULL AND currency_id IS NOT NULL
  AND total_amount_incl_tax > 0 AND number_key <> ''
GROUP BY ALL
HAVING payments > 1
