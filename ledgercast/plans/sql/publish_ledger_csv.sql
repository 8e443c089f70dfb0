WITH texts AS (
    SELECT
        load_order,
        nullif(COLUMNS('_(id|number|cd|nm|nr|code|type|mode|us|l1|l4)$'), '')
    FROM revenue_ledger
)
SELECT * FROM revenue_ledger WHERE false
UNION ALL BY NAME
SELECT
    texts.*, ledger_year, ledger_month, net_revenue,
    invoice_date, bill_effective_dt, cv_effective_dt, cv_expiration_dt
FROM texts
JOIN revenue_ledger USING (load_order)
