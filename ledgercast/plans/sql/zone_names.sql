-- Each department's zone according to its last row.
SELECT department_code, replace(zone_name, 'ORG_', '') AS zone_name
FROM department_zones
WHERE department_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY department_code ORDER BY load_order DESC) = 1
