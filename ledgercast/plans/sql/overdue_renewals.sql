-- uses: account_months, read_prediction_report
WITH latest AS (SELECT max(ledger_year * 100 + ledger_month) AS stamp FROM revenue_ledger),
chances AS (
    SELECT client_number, product_line_nm, recurring, prediction_year, min(prediction_probability) AS chance
    FROM read_prediction_report
    GROUP BY ALL
)
SELECT
    product_line_nm,
    (row_number() OVER (PARTITION BY product_line_nm ORDER BY py_revenue DESC, client_number))::INT AS risk_rank,
    client_number, py_renewal_month, py_revenue AS revenue_at_risk, chance AS prediction_probability
FROM account_months
LEFT JOIN chances USING (client_number, product_line_nm, recurring, prediction_year)
JOIN latest ON prediction_year = stamp // 100 AND py_renewal_month < stamp % 100
WHERE scope = 'ledger' AND recurring AND cy_renewal_month IS NULL
QUALIFY risk_rank <= 25
