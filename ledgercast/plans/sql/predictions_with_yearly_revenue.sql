-- uses: read_prediction_report, closed_lines, product_buckets
WITH aged AS (
    SELECT *, if(bucket = product_bucket, as_of // 4 - ledger_year, NULL) AS age
    FROM closed_lines, product_buckets
    WHERE is_csr
),
yearly AS (
    SELECT
        client AS client_number, product_bucket AS product_line_nm, recurring,
        sum(if(age = 0, amount, 0)) AS revenue_year_0,
        sum(if(age = 1, amount, 0)) AS revenue_year_1,
        sum(if(age = 2, amount, 0)) AS revenue_year_2,
        sum(if(age = 3, amount, 0)) AS revenue_year_3,
        sum(if(age = 4, amount, 0)) AS revenue_year_4
    FROM aged
    GROUP BY ALL
)
SELECT client_number, product_line_nm, recurring, prediction_probability, COLUMNS('^revenue_year_')
FROM read_prediction_report
LEFT JOIN yearly USING (client_number, product_line_nm, recurring)
