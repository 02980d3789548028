-- uses: mapped_invoices, current_invoices
WITH bookings AS (
    SELECT DISTINCT ON (supplier_id, supplier_invoice_number) * FROM current_invoices ORDER BY invoice_id
)
SELECT p.portal_invoice_id, p.freelancer_id, e.invoice_id,
       upper(trim(c.currency_id, ' ')) AS claimed_currency, c.claimed_net, c.claimed_gross,
       upper(trim(e.currency_id, ' ')) AS booked_currency, e.total_amount_excl_tax AS booked_net,
       e.total_amount_incl_tax AS booked_gross,
       CASE WHEN e.invoice_id IS NULL THEN 'not_booked'
            WHEN c.portal_invoice_id IS NULL THEN 'no_claim'
            WHEN claimed_currency || booked_currency IS NULL
                 OR claimed_net + claimed_gross + booked_net + booked_gross IS NULL THEN 'incomplete'
            WHEN claimed_currency <> booked_currency THEN 'currency_differs'
            WHEN abs(claimed_net - booked_net) > 0.01 THEN 'net_differs'
            WHEN abs(claimed_gross - booked_gross) > 0.01 THEN 'gross_differs'
            ELSE 'agrees' END AS verdict,
       if(verdict IN ('net_differs', 'gross_differs', 'agrees'), claimed_gross - booked_gross, NULL)::DECIMAL(29, 4)
           AS gross_difference
FROM mapped_invoices p
LEFT JOIN (SELECT DISTINCT * FROM portal_claims) c ON c.portal_invoice_id = p.portal_invoice_id
LEFT JOIN bookings e ON e.supplier_invoice_number = p.erp_invoice_number AND e.supplier_id = p.mapped_supplier_id
WHERE p.is_submitted
