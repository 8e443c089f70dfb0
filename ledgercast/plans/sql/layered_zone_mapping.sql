WITH layers AS (
    SELECT department_code, zone_name, load_order, 'extra' AS layer, 1 AS priority FROM zone_overrides
    UNION ALL SELECT department_code, plan_zone, load_order, 'plan', 2 FROM plan_extract
    UNION ALL SELECT department_code, zone_name, load_order, 'base', 3 FROM department_zones
),
resolved AS (
    SELECT department_code, replace(zone_name, 'ORG_', '') AS zone_name, layer
    FROM layers
    WHERE department_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY department_code ORDER BY priority, load_order DESC) = 1
)
SELECT resolved.*, count(load_order) AS line_count, coalesce(sum(net_revenue), 0) AS net_revenue
FROM resolved
LEFT JOIN revenue_ledger ON fcs_department_cd = department_code
GROUP BY ALL
