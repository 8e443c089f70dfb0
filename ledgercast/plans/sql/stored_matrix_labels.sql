-- uses: regression_matrix, zoned_lines
WITH horizons AS (
    SELECT range::INT AS horizon, (SELECT max(as_of) FROM zoned_lines) AS newest FROM range(4)
),
wanted AS (SELECT *, newest - 7 + horizon AS tune, newest - 3 + horizon AS refit FROM horizons)
SELECT
    sales_zone, client_number, product_line_nm, industry, market_segment, horizon,
    0 AS latest_year_offset, newest % 4 + 1 AS latest_quarter,
    format('renewal_revenue_year_{}_q{}', newest // 4 - tune // 4, tune % 4 + 1) AS tune_column,
    sum(if(ledger_year * 4 + ledger_quarter - 1 = tune, renewal_revenue, 0)) AS tune_label,
    format('renewal_revenue_year_{}_q{}', newest // 4 - refit // 4, refit % 4 + 1) AS refit_column,
    sum(if(ledger_year * 4 + ledger_quarter - 1 = refit, renewal_revenue, 0)) AS refit_label
FROM regression_matrix, wanted
GROUP BY ALL
