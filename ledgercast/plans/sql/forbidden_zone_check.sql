-- uses: zone_names
SELECT
    ledger_year,
    count(*) AS line_count,
    count(*) FILTER (zone_name = 'BM Bermuda') AS violation_count,
    coalesce(sum(net_revenue) FILTER (zone_name = 'BM Bermuda'), 0) AS violation_revenue,
    min(load_order) FILTER (zone_name = 'BM Bermuda') AS first_violation,
    violation_count = 0 AS passed
FROM revenue_ledger
LEFT JOIN zone_names ON department_code = fcs_department_cd
GROUP BY ledger_year
