SELECT DISTINCT *, date_trunc('month', created_date)::DATE AS created_month FROM portal_invoices
