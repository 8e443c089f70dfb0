-- uses: read_ledger_exports, read_prediction_report, zone_names
WITH monthly AS (
    SELECT
        coalesce(client_number, 'missing_client') AS client,
        if(product_line_nm IN ('Casualty', 'FINPRO', 'Property', 'Surety'), product_line_nm, 'Others') AS bucket,
        n.product_subgroup_cd IS NULL AND duration_cd IS DISTINCT FROM 'non-renewing policy' AS recurs,
        ledger_year, ledger_month, sum(net_revenue) AS revenue
    FROM read_ledger_exports AS e
    JOIN zone_names ON department_code = fcs_department_cd
    LEFT JOIN (SELECT DISTINCT * FROM nr_subgroups) AS n ON n.product_subgroup_cd = e.product_subgroup_cd
    WHERE production_code = 'Renewal' AND zone_name IN (
        'Central Zone', 'Northeast Zone', 'West Zone', 'Southeast Zone', 'ACS', 'Florida Zone', 'East Zone'
    )
    GROUP BY ALL
),
renewed AS (
    SELECT client, bucket, recurs, ledger_year, min(ledger_month) FILTER (revenue > 0) AS first_month
    FROM monthly
    GROUP BY ALL
    HAVING sum(revenue) > 0
)
SELECT r.* REPLACE (first_month AS cy_renewal_month)
FROM read_prediction_report AS r
LEFT JOIN renewed
    ON client = client_number AND bucket = product_line_nm AND recurs = recurring AND ledger_year = prediction_year
