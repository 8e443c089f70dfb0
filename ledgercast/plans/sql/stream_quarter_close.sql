-- uses: zoned_lines
WITH months AS (
    SELECT sales_zone, ledger_year, ledger_quarter, ledger_month, min(load_order) AS opened, max(load_order) AS ended
    FROM zoned_lines
    GROUP BY ALL
)
SELECT
    sales_zone, ledger_year, ledger_quarter, count(*)::INT AS months_seen, count(*) = 3 AS is_complete,
    if(count(*) = 3, max(opened), NULL) AS completed_at, max(ended) AS last_load_order
FROM months
GROUP BY ALL
