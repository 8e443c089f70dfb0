-- uses: loaded_ledger
WITH years AS (
    SELECT
        ledger_year, count(*) AS line_count, coalesce(sum(net_revenue), 0) AS net_revenue,
        count(DISTINCT ledger_month) FILTER (ledger_month >= 10) = 3 AS ended
    FROM loaded_ledger
    GROUP BY ledger_year
),
based AS (SELECT *, max(ledger_year + ended::INT) OVER () AS base_year FROM years)
SELECT
    ledger_year, base_year, base_year - ledger_year AS year_offset, year_offset <= 4 AS retained,
    line_count, net_revenue
FROM based
