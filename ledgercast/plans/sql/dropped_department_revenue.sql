-- uses: described_lines, zone_names
SELECT
    fcs_department_cd, ledger_year, zone_name,
    CASE
        WHEN fcs_department_cd IS NULL THEN 'no_department'
        WHEN department_code IS NULL THEN 'unmapped'
        WHEN zone_name IS NULL THEN 'no_zone'
        ELSE 'other_zone'
    END AS reason,
    count(*) AS line_count,
    sum(amount) AS net_revenue
FROM described_lines
LEFT JOIN zone_names ON department_code = fcs_department_cd
WHERE sales_zone IS NULL
GROUP BY ALL
