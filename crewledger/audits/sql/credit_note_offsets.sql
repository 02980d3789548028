-- uses: settled_invoices
-- Walks through each supplier's documents of one amount, keeping a stack of the invoices not yet cancelled.
WITH RECURSIVE queued AS (
    SELECT invoice_id, total_amount_incl_tax < 0 AS is_credit,
           dense_rank() OVER (ORDER BY supplier_id, currency_id, abs(total_amount_incl_tax)) AS queue,
           row_number() OVER (PARTITION BY supplier_id, currency_id, abs(total_amount_incl_tax)
                              ORDER BY coalesce(received_date, valid_from), total_amount_incl_tax DESC,
                                       invoice_id) AS turn
    FROM settled_invoices
    WHERE COLUMNS(['supplier_id', 'currency_id', 'total_amount_incl_tax']) IS NOT NULL
      AND coalesce(received_date, valid_from) IS NOT NULL AND NOT is_void
), walk AS (
    SELECT DISTINCT queue, 0::BIGINT AS turn, []::BIGINT[] AS stack, NULL::BIGINT AS invoice_id, NULL::BIGINT AS top
    FROM queued WHERE is_credit
    UNION ALL
    SELECT q.queue, q.turn, if(is_credit, array_pop_back(stack), list_append(stack, q.invoice_id)),
           q.invoice_id, stack[-1]
    FROM walk w JOIN queued q ON q.queue = w.queue AND q.turn = w.turn + 1
)
SELECT c.invoice_id AS credit_note_id, i.invoice_id AS cancelled_invoice_id, c.supplier_id, c.currency_id,
       -c.total_amount_incl_tax AS amount_gross,
       CASE WHEN c.is_void THEN 'void'
            WHEN i.invoice_id IS NULL THEN 'no_invoice'
            WHEN i.is_paid AND NOT c.is_paid THEN 'refund_due'
            ELSE 'offset' END AS finding
FROM settled_invoices c
LEFT JOIN walk w ON w.invoice_id = c.invoice_id
LEFT JOIN settled_invoices i ON i.invoice_id = w.top
WHERE c.total_amount_incl_tax < 0
