-- uses: read_ledger_exports
SELECT
    ledger_year, ledger_month, count(*) AS line_count, count(net_revenue) AS amount_count,
    coalesce(sum(net_revenue), 0) AS net_revenue
FROM read_ledger_exports
GROUP BY ALL
