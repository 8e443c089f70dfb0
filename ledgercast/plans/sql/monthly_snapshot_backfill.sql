-- uses: described_lines, read_prediction_report
WITH months AS (SELECT range::INT AS snapshot_month FROM range(1, 13)),
monthly AS (
    SELECT
        client AS client_number, bucket AS product_line_nm, recurring, ledger_year AS prediction_year,
        ledger_month, sum(amount) AS revenue
    FROM described_lines
    WHERE is_renewal
    GROUP BY ALL
),
renewed AS (
    SELECT * EXCLUDE (ledger_month, revenue), min(ledger_month) FILTER (revenue > 0) AS first_month
    FROM monthly
    JOIN months ON ledger_month <= snapshot_month
    GROUP BY ALL
    HAVING sum(revenue) > 0
)
SELECT
    prediction_year, snapshot_month, product_line_nm, recurring,
    count(*) AS report_rows,
    count(first_month) AS renewed_rows,
    count(*) FILTER (first_month = snapshot_month) AS newly_renewed_rows
FROM (SELECT * FROM read_prediction_report, months)
LEFT JOIN renewed USING (client_number, product_line_nm, recurring, prediction_year, snapshot_month)
GROUP BY ALL
