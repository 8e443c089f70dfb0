-- uses: forecast_cohorts, regression_matrix, zoned_lines
-- Each entity's renewal revenue by the number of quarters before the as-of quarter.
SELECT c.*, renewal_revenue, (SELECT max(as_of) FROM zoned_lines) - (ledger_year * 4 + ledger_quarter - 1) AS age
FROM forecast_cohorts AS c
JOIN regression_matrix AS m USING (sales_zone, client_number, industry, market_segment)
WHERE c.product_line_nm IS NOT DISTINCT FROM m.product_line_nm
