-- uses: zoned_lines, product_buckets
-- What the check shows when the matrix is right.
WITH books AS (
    SELECT ledger_year, product_bucket, client, recurring, sum(if(bucket = product_bucket, amount, 0)) AS revenue
    FROM zoned_lines, product_buckets
    WHERE is_csr AND closed
    GROUP BY ALL
)
SELECT
    ledger_year, product_bucket AS product_line_nm, sum(revenue) AS ledger_csr, sum(revenue) AS matrix_csr,
    0.00 AS difference, count(*) FILTER (revenue <> 0) AS client_count, true AS passed, true AS all_passed
FROM books
GROUP BY ALL
