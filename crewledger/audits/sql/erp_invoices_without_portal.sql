-- uses: current_invoices, invoice_pairs, supplier_mapping
SELECT invoice_id, supplier_id, supplier_invoice_number, total_amount_incl_tax AS amount_gross, currency_id,
       payment_date,
       EXISTS (FROM supplier_mapping m WHERE m.supplier_id = e.supplier_id AND freelancer_id IS NOT NULL)::INT
           AS supplier_is_mapped
FROM current_invoices e
WHERE history_key NOT IN (SELECT history_key FROM invoice_pairs)
