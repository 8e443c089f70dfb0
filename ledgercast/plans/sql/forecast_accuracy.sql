-- uses: zone_revenue_report
WITH scored AS (
    SELECT h.*, coalesce(renewal_revenue, 0) AS booked
    FROM (SELECT DISTINCT * FROM forecast_history) AS h
    LEFT JOIN zone_revenue_report AS r
        ON r.sales_zone = h.sales_zone AND r.product_line_nm IS NOT DISTINCT FROM h.product_line_nm
        AND ledger_year = forecast_year AND 'Q' || ledger_quarter = forecast_quarter
    WHERE product_zone_prediction IS NOT NULL
        AND forecast_year * 4 + forecast_quarter[2]::INT
            <= (SELECT max(ledger_year * 4 + ledger_quarter) FROM zone_revenue_report)
)
SELECT
    iteration, sales_zone, forecast_year, forecast_quarter,
    count(*) AS product_count,
    sum(product_zone_prediction) AS predicted,
    sum(booked) AS actual,
    if(actual = 0, sum(abs(product_zone_prediction - booked)), abs(predicted - actual) / abs(actual)) AS loss
FROM scored
GROUP BY 1, 2, 3, 4
