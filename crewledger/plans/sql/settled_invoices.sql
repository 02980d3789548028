-- uses: current_invoices
-- Each current ERP invoice, with whether it is paid, by its date or its status, and whether it is void.
SELECT *,
       payment_date IS NOT NULL OR EXISTS (FROM lookups WHERE list_name = 't_ord_invoice' AND code = status_code
                                                          AND label = 'Paid') AS is_paid,
       EXISTS (FROM lookups WHERE list_name = 't_ord_invoice' AND code = status_code
                              AND label IN ('Rejected', 'Cancelled')) AS is_void
FROM current_invoices
