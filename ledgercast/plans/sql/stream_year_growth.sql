-- uses: described_lines, year_growth_features
WITH totals AS (
    SELECT client AS client_number, ledger_year, ledger_quarter, sum(amount) AS csr_revenue
    FROM described_lines
    WHERE is_csr
    GROUP BY ALL
),
bases AS (SELECT client_number, ledger_year + 1 AS ledger_year, ledger_quarter, csr_revenue AS base_revenue FROM totals)
SELECT DISTINCT totals.*, base_revenue, yy_growth_rate_client
FROM totals
LEFT JOIN bases USING (client_number, ledger_year, ledger_quarter)
JOIN year_growth_features USING (client_number, ledger_year, ledger_quarter)
