-- uses: mapped_invoices, invoice_pairs
SELECT portal_invoice_id, history_key, freelancer_id,
       (created_date::DATE - invoice_date::DATE)::INT AS days_to_entry,
       (received_date::DATE - created_date::DATE)::INT AS days_to_erp,
       (payment_date::DATE - received_date::DATE)::INT AS days_to_payment,
       (payment_date::DATE - due_date::DATE)::INT AS days_past_due,
       ((days_to_entry < 0 OR days_to_erp < 0 OR days_to_payment < 0) IS TRUE)::INT AS out_of_order
FROM mapped_invoices
JOIN invoice_pairs USING (portal_invoice_id)
WHERE is_kept
