-- uses: feature_lines, feature_panel
WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY slice, client, period, industry) AS industries,
        count(*) OVER (PARTITION BY slice, client, period, market_segment) AS segments
    FROM feature_lines
    WHERE target = 'forecast'
),
modes AS (
    SELECT
        slice, client, period,
        first(industry ORDER BY industries DESC, industry) AS industry,
        first(market_segment ORDER BY segments DESC, market_segment) AS segment
    FROM counted
    GROUP BY ALL
)
SELECT
    slice AS sales_zone, client AS client_number, product AS product_line_nm, ledger_year, ledger_quarter,
    industry,
    if(segment IN ('Corporate', 'Risk Management'), segment, 'Other') AS market_segment,
    p.* EXCLUDE (target, slice, client, product, period, ledger_year, ledger_quarter)
FROM feature_panel AS p
JOIN modes USING (slice, client, period)
