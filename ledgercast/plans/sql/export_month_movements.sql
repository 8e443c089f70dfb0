-- uses: current_export
WITH both_sides AS (
    SELECT *, false AS in_export FROM revenue_ledger WHERE ledger_year = (SELECT max(ledger_year) FROM revenue_ledger)
    UNION ALL BY NAME
    SELECT *, true AS in_export FROM current_export
),
departments AS (
    SELECT
        ledger_year, ledger_month, fcs_department_cd,
        count(*) FILTER (NOT in_export) AS lines_before, count(*) FILTER (in_export) AS lines_after,
        coalesce(sum(net_revenue) FILTER (NOT in_export), 0) AS revenue_before,
        coalesce(sum(net_revenue) FILTER (in_export), 0) AS revenue_after
    FROM both_sides
    GROUP BY ALL
)
SELECT
    ledger_year, ledger_month, sum(lines_before)::BIGINT AS stored_lines, sum(lines_after)::BIGINT AS export_lines,
    sum(greatest(lines_before - lines_after, 0))::BIGINT AS lost_lines,
    count(*) FILTER (lines_after = 0) AS lost_departments,
    sum(revenue_before) AS stored_revenue, sum(revenue_after) AS export_revenue,
    export_revenue - stored_revenue AS difference, lost_lines <= stored_lines * 0.1::DOUBLE AS passed
FROM departments
GROUP BY ledger_year, ledger_month
