-- uses: active_ledger
WITH active AS MATERIALIZED (SELECT * FROM active_ledger)
SELECT * REPLACE (nullif(client_number, '') AS client_number, nullif(client_size, '') AS client_size)
FROM (WITH revenue_ledger AS (SELECT * FROM active) SELECT * FROM ({{client_revenue_report}}))
