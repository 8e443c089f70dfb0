-- uses: regression_matrix, clean_plan_extract, zoned_lines
WITH stacked AS (
    SELECT
        sales_zone, client_number, product_line_nm, ledger_year, ledger_quarter,
        non_recurring_revenue AS booked, 0 AS planned
    FROM regression_matrix
    UNION ALL
    SELECT sales_zone, client_number, product_line_nm, plan_year, plan_quarter, 0, coalesce(nr_override, 0)
    FROM clean_plan_extract
    SEMI JOIN regression_matrix USING (sales_zone, client_number, product_line_nm)
),
dated AS (
    SELECT *, (SELECT max(as_of) FROM zoned_lines) - (ledger_year * 4 + ledger_quarter - 1) AS age FROM stacked
)
SELECT
    sales_zone, client_number, product_line_nm, ledger_year, ledger_quarter,
    sum(booked) AS non_recurring_revenue,
    sum(planned) AS adjustments,
    sum(booked) + sum(if(age > 0, planned, 0)) AS adjusted_non_recurring_revenue
FROM dated
WHERE age >= 0
GROUP BY ALL
