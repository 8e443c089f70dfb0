-- uses: clean_ledger
WITH counted AS (
    SELECT
        coalesce(client_number, 'missing_client') AS client, ledger_year, (ledger_month + 2) // 3 AS ledger_quarter,
        sales_zone, industry, market_segment,
        count(sales_zone) OVER (PARTITION BY client, ledger_year, ledger_quarter, sales_zone) AS zones,
        count(industry) OVER (PARTITION BY client, ledger_year, ledger_quarter, industry) AS industries,
        count(market_segment) OVER (PARTITION BY client, ledger_year, ledger_quarter, market_segment) AS segments
    FROM clean_ledger
),
modes AS (
    SELECT
        client AS client_number, ledger_year, ledger_quarter,
        first(sales_zone ORDER BY zones DESC, sales_zone) AS sales_zone,
        first(industry ORDER BY industries DESC, industry) AS industry,
        first(market_segment ORDER BY segments DESC, market_segment) AS market_segment
    FROM counted
    GROUP BY ALL
)
SELECT
    *,
    coalesce(nullif(industry, 'Missing'), 'Others') AS model_industry,
    if(market_segment IN ('Corporate', 'Risk Management'), market_segment, 'Other') AS model_segment
FROM modes
