-- uses: cohort_quarters, zoned_lines
WITH horizons AS (SELECT range::INT AS horizon, (SELECT max(as_of) FROM zoned_lines) + range + 1 AS due FROM range(4))
SELECT
    CASE grouping(sales_zone, cohort_product)
        WHEN 0 THEN 'Product Zone Prediction' WHEN 1 THEN 'Zone Prediction' ELSE 'US Prediction'
    END AS model_type,
    sales_zone, cohort_product, horizon, (due // 4)::INT AS forecast_year, 'Q' || (due % 4 + 1) AS forecast_quarter,
    count(DISTINCT (sales_zone, client_number, product_line_nm, industry, market_segment)) AS entity_count,
    sum(if(age = 3 - horizon, renewal_revenue, 0)) AS label_total
FROM cohort_quarters, horizons
GROUP BY horizon, due, ROLLUP (sales_zone, cohort_product)
