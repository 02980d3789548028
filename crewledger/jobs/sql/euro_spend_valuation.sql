-- uses: settled_invoices
WITH rates AS (
    SELECT currency_id, rate_date, arg_max(units_per_euro, rate_key)::DOUBLE AS rate
    FROM exchange_rates
    WHERE units_per_euro > 0
    GROUP BY ALL
), invoices AS (
    SELECT *, if(is_paid, payment_date, TIMESTAMP '2026-01-01') AS valued_at FROM settled_invoices WHERE NOT is_void
)
SELECT invoice_id, i.currency_id, received_date, total_amount_incl_tax AS amount_gross, is_paid::INT AS is_paid,
       amount_gross::DOUBLE / if(i.currency_id = 'EUR', 1, booked.rate) AS booked_eur,
       amount_gross::DOUBLE / if(i.currency_id = 'EUR', 1, valued.rate) AS valued_eur,
       valued_eur - booked_eur AS exchange_loss_eur
FROM invoices i
ASOF LEFT JOIN rates booked ON booked.currency_id = i.currency_id AND booked.rate_date <= received_date
ASOF LEFT JOIN rates valued ON valued.currency_id = i.currency_id AND valued.rate_date <= valued_at
