-- uses: mapped_invoices
WITH dated AS (
    SELECT *, (SELECT last(erp_supplier_id ORDER BY l.created_date, erp_supplier_id)
               FROM portal_log l
               WHERE log_name = 'erp_supplier' AND erp_supplier_id IS NOT NULL
                 AND l.freelancer_id = p.freelancer_id AND l.created_date <= p.created_date) AS as_of_supplier_id
    FROM mapped_invoices p
)
SELECT portal_invoice_id, mapped_supplier_id, as_of_supplier_id,
       (bool_or(supplier_id = mapped_supplier_id) IS TRUE)::INT AS matches_mapped,
       (bool_or(supplier_id = as_of_supplier_id) IS TRUE)::INT AS matches_as_of
FROM dated
LEFT JOIN erp_invoices ON supplier_invoice_number = erp_invoice_number AND active = 1
GROUP BY ALL
