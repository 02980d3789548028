-- uses: invoice_match_outcomes, mapped_invoices
WITH counts AS (
    SELECT date_trunc('month', created_date)::DATE AS month_start, outcome, count(*) AS invoices,
           count(DISTINCT p.freelancer_id) AS freelancers
    FROM invoice_match_outcomes
    JOIN mapped_invoices p USING (portal_invoice_id)
    GROUP BY ALL
)
SELECT *, invoices / sum(invoices) OVER (PARTITION BY month_start) AS invoice_share FROM counts
