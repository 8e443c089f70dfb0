-- uses: regression_matrix
WITH folded AS (
    SELECT
        *,
        if(industry = 'Missing', 'Others', industry) AS model_industry,
        if(count(*) OVER (PARTITION BY sales_zone, product_line_nm) < 200, 'Other', product_line_nm) AS cohort_product
    FROM (SELECT DISTINCT sales_zone, client_number, product_line_nm, industry, market_segment FROM regression_matrix)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY sales_zone, cohort_product) AS cohort_size FROM folded)
SELECT *, (dense_rank() OVER (ORDER BY cohort_size DESC, sales_zone, cohort_product NULLS LAST))::INT AS cohort_rank
FROM sized
