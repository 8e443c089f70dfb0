-- uses: zone_names
-- Every ledger line with the derived columns that most statements need.
SELECT
    l.*,
    n.product_subgroup_cd IS NOT NULL
        OR duration_cd IS NOT DISTINCT FROM 'non-renewing policy' AS non_recurring_flag,
    CASE
        WHEN zone_name IN (
            'Central Zone', 'Northeast Zone', 'West Zone', 'Southeast Zone', 'ACS', 'Florida Zone', 'East Zone'
        ) THEN zone_name
    END AS sales_zone,
    NOT non_recurring_flag AS recurring,
    coalesce(client_number, 'missing_client') AS client,
    if(product_line_nm IN ('Casualty', 'FINPRO', 'Property', 'Surety'), product_line_nm, 'Others') AS bucket,
    (ledger_month + 2) // 3 AS ledger_quarter,
    ledger_year * 4 + ledger_quarter - 1 AS period,
    coalesce(production_code IN ('Renewal', 'New business', 'Expanded services'), false) AS is_csr,
    coalesce(production_code = 'Renewal', false) AS is_renewal,
    coalesce(net_revenue, 0) AS amount
FROM revenue_ledger AS l
LEFT JOIN zone_names ON department_code = fcs_department_cd
LEFT JOIN (SELECT DISTINCT * FROM nr_subgroups) AS n ON n.product_subgroup_cd = l.product_subgroup_cd
