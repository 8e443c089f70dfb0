-- uses: loaded_ledger
SELECT
    ledger_year, ledger_month, origin, count(*) AS line_count, count(DISTINCT client_number) AS client_count,
    coalesce(sum(net_revenue), 0) AS net_revenue
FROM loaded_ledger
GROUP BY ALL
