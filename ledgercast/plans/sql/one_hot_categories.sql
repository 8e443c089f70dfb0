-- uses: cohort_quarters, forecast_cohorts
WITH seen AS (
    SELECT DISTINCT
        sales_zone, unnest([1, 2, 3]) AS kind, unnest([model_industry, market_segment, cohort_product]) AS level
    FROM cohort_quarters
    WHERE age BETWEEN 4 AND 11
),
kept AS (SELECT * FROM seen QUALIFY level > min(level) OVER (PARTITION BY sales_zone, kind)),
slots AS (SELECT *, (row_number() OVER (PARTITION BY sales_zone ORDER BY kind, level) - 1)::INT AS slot FROM kept)
SELECT
    sales_zone, client_number, product_line_nm, industry, market_segment,
    max(slot) FILTER (kind = 1 AND level = model_industry) AS industry_slot,
    max(slot) FILTER (kind = 2 AND level = market_segment) AS segment_slot,
    max(slot) FILTER (kind = 3 AND level = cohort_product) AS product_slot,
    count(slot)::INT AS indicator_count
FROM forecast_cohorts
LEFT JOIN slots USING (sales_zone)
GROUP BY ALL
