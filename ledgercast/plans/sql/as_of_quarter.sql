WITH scoped AS (
    SELECT 'ledger' AS level_name, NULL AS fcs_department_cd, ledger_year, ledger_month FROM revenue_ledger
    UNION ALL SELECT 'department', fcs_department_cd, ledger_year, ledger_month FROM revenue_ledger
),
quarters AS (
    SELECT
        level_name, fcs_department_cd, ledger_year, (ledger_month + 2) // 3 AS ledger_quarter,
        count(DISTINCT ledger_month) = 3 AS complete
    FROM scoped
    GROUP BY ALL
),
latest AS (
    SELECT
        level_name, fcs_department_cd, max(ledger_year) AS latest_year,
        max(ledger_year * 10 + ledger_quarter) FILTER (complete) AS closed
    FROM quarters
    GROUP BY ALL
)
SELECT
    * EXCLUDE (closed),
    if(closed // 10 = latest_year, closed % 10, 0) AS latest_full_quarter,
    closed // 10 AS closed_year,
    closed % 10 AS closed_quarter
FROM latest
