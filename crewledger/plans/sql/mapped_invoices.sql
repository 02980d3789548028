-- uses: supplier_mapping
-- Each portal invoice once, with its number of copies and its freelancer's supplier.
SELECT p.*, m.supplier_id AS mapped_supplier_id, p.is_draft IS DISTINCT FROM 1 AS is_submitted
FROM (SELECT *, count(*) AS copies FROM portal_invoices GROUP BY ALL) p
LEFT JOIN supplier_mapping m USING (freelancer_id)
