-- uses: zone_names, zoned_lines
WITH product_names AS (
    SELECT product_line_cd, product_line_nm
    FROM zoned_lines
    WHERE product_line_nm IS NOT NULL
    GROUP BY product_line_cd, product_line_nm
    QUALIFY row_number() OVER (PARTITION BY product_line_cd ORDER BY count(*) DESC, product_line_nm) = 1
),
dated AS (
    SELECT
        *,
        list_position(
            ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], time_label[:3]
        ) AS plan_month,
        if(regexp_full_match(planning_year, 'FY[0-9]{2}'), try_cast(planning_year[3:] AS INT), NULL) AS yy
    FROM plan_extract
)
SELECT
    load_order,
    zone_name AS sales_zone,
    replace(client_code, '-US', '') AS client_number,
    coalesce(product_line_nm, 'Product Line Not Available') AS product_line_nm,
    CASE
        WHEN contains(account_name, 'PY') THEN 1999 + yy
        WHEN 2000 + yy = (SELECT max(ledger_year) FROM zoned_lines) THEN 2000 + yy
    END AS plan_year,
    (plan_month + 2) // 3 AS plan_quarter,
    plan_month,
    CASE
        WHEN contains(account_name, 'Expanded') THEN 'Expanded services'
        WHEN contains(account_name, 'New Client') THEN 'New business'
        WHEN contains(account_name, 'Renewal') THEN 'Renewal'
        ELSE 'Unknown'
    END AS production_code,
    CASE
        WHEN contains(account_name, 'Non Recurring') THEN 'Non Recurring'
        WHEN contains(account_name, 'Recurring') AND NOT contains(account_name, 'Non') THEN 'Recurring'
    END AS recurring_label,
    nr_override
FROM dated
JOIN zone_names USING (department_code)
LEFT JOIN product_names ON product_line_cd = product_code
WHERE zone_name IN (
    'Central Zone', 'Northeast Zone', 'West Zone', 'Southeast Zone', 'ACS', 'Florida Zone', 'East Zone'
)
