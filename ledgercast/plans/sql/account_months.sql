-- uses: described_lines
-- Each account's renewal months for every prediction year, over all lines and over the sales zones only.
WITH scoped AS (
    SELECT 'ledger' AS scope, * FROM described_lines
    UNION ALL SELECT 'zones', * FROM described_lines WHERE sales_zone IS NOT NULL
),
monthly AS (
    SELECT
        scope, client, bucket, recurring, ledger_year + 1 AS prediction_year, ledger_month,
        sum(if(production_code = 'Unknown', 0, amount)) AS py, 0 AS cy
    FROM scoped
    GROUP BY ALL
    UNION ALL
    SELECT scope, client, bucket, recurring, ledger_year, ledger_month, 0, sum(if(is_renewal, amount, 0))
    FROM scoped
    GROUP BY ALL
)
SELECT
    scope, client AS client_number, bucket AS product_line_nm, recurring, prediction_year,
    if(sum(py) > 0, min(ledger_month) FILTER (py > 0), NULL) AS py_renewal_month,
    if(sum(cy) > 0, min(ledger_month) FILTER (cy > 0), NULL) AS cy_renewal_month,
    sum(py) <= 0 AND max(py) > 0 AS py_voided,
    sum(cy) <= 0 AND max(cy) > 0 AS cy_voided,
    sum(py) AS py_revenue
FROM monthly
GROUP BY 1, 2, 3, 4, 5
