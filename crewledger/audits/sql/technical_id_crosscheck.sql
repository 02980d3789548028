-- uses: mapped_invoices, current_invoices
SELECT portal_invoice_id, erp_technical_invoice_id,
       CASE WHEN NOT EXISTS (FROM erp_invoices v WHERE v.invoice_id = erp_technical_invoice_id) THEN 'unknown_id'
            WHEN e.invoice_id IS NULL THEN 'no_active_row'
            WHEN supplier_invoice_number = erp_invoice_number
                THEN if(supplier_id = mapped_supplier_id, 'agrees', 'supplier_differs')
            ELSE if(supplier_id = mapped_supplier_id, 'number_differs', 'both_differ') END AS verdict,
       supplier_invoice_number AS erp_number, supplier_id AS erp_supplier_id
FROM mapped_invoices p
LEFT JOIN current_invoices e ON e.invoice_id = p.erp_technical_invoice_id
WHERE erp_technical_invoice_id IS NOT NULL
