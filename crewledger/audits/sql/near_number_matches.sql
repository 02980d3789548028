-- uses: mapped_invoices, current_invoices, invoice_pairs
WITH unmatched AS (
    SELECT *, upper(regexp_replace(erp_invoice_number, '[^A-Za-z0-9]', '', 'g')) AS reduced
    FROM mapped_invoices
    WHERE is_submitted AND portal_invoice_id NOT IN (SELECT portal_invoice_id FROM invoice_pairs)
), unclaimed AS (
    SELECT *, upper(regexp_replace(supplier_invoice_number, '[^A-Za-z0-9]', '', 'g')) AS reduced
    FROM current_invoices
    WHERE history_key NOT IN (SELECT history_key FROM invoice_pairs)
)
SELECT DISTINCT ON (portal_invoice_id) portal_invoice_id, invoice_id, erp_invoice_number, supplier_invoice_number,
       levenshtein(p.reduced, e.reduced)::INT AS distance, count(*) OVER (PARTITION BY portal_invoice_id) AS candidates
FROM unmatched p
JOIN unclaimed e ON e.supplier_id = p.mapped_supplier_id
WHERE p.reduced <> '' AND e.reduced <> '' AND levenshtein(p.reduced, e.reduced) <= 1
ORDER BY portal_invoice_id, distance, invoice_id
