-- uses: zoned_lines, regression_matrix
WITH booked AS (
    SELECT
        ledger_year,
        sum(if(is_renewal AND closed, amount, 0)) AS ledger_renewal,
        sum(if(is_renewal AND NOT closed, amount, 0)) AS open_renewal
    FROM zoned_lines
    GROUP BY ALL
),
built AS (
    SELECT
        ledger_year,
        sum(renewal_revenue) AS revenue,
        count(DISTINCT (sales_zone, client_number, product_line_nm, industry, market_segment)) AS entities
    FROM regression_matrix
    GROUP BY ALL
)
SELECT
    booked.*,
    coalesce(revenue, 0) AS matrix_renewal,
    matrix_renewal - ledger_renewal AS difference,
    coalesce(entities, 0) AS entity_count,
    difference = 0 AS passed
FROM booked
LEFT JOIN built USING (ledger_year)
