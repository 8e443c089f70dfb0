SELECT min(load_order) AS load_order, * EXCLUDE (load_order), count(*) AS copies
FROM revenue_ledger
GROUP BY ALL
