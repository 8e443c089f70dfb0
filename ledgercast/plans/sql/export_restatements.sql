-- uses: current_export
WITH stored AS (
    SELECT revenue_id, ledger_month, count(*) AS lines, sum(net_revenue) AS revenue
    FROM revenue_ledger
    WHERE ledger_year = (SELECT max(ledger_year) FROM revenue_ledger)
    GROUP BY ALL
),
fresh AS (
    SELECT revenue_id, ledger_month, count(*) AS lines, sum(net_revenue) AS revenue FROM current_export GROUP BY ALL
)
SELECT
    coalesce(s.revenue_id, e.revenue_id) AS revenue_id,
    coalesce(s.ledger_month, e.ledger_month) AS ledger_month,
    CASE WHEN s.lines IS NULL THEN 'added' WHEN e.lines IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    coalesce(s.lines, 0) AS stored_lines,
    coalesce(e.lines, 0) AS export_lines,
    coalesce(s.revenue, 0) AS stored_revenue,
    coalesce(e.revenue, 0) AS export_revenue,
    export_revenue - stored_revenue AS difference
FROM stored AS s
FULL JOIN fresh AS e ON s.revenue_id IS NOT DISTINCT FROM e.revenue_id AND s.ledger_month = e.ledger_month
WHERE stored_lines <> export_lines OR difference <> 0
