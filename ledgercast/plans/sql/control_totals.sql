-- uses: clean_ledger, consolidate_ledger
WITH stages AS (
    SELECT 'raw' AS stage, * FROM revenue_ledger
    UNION ALL BY NAME SELECT 'cleaned' AS stage, * FROM clean_ledger
    UNION ALL BY NAME SELECT 'consolidated' AS stage, * FROM consolidate_ledger
),
measured AS (
    SELECT *, if(production_code IN ('Renewal', 'New business', 'Expanded services'), net_revenue, 0) AS csr
    FROM stages
)
SELECT
    stage, ledger_year, count(*) AS line_count,
    coalesce(sum(net_revenue), 0) AS net_revenue,
    coalesce(sum(csr), 0) AS csr_revenue,
    coalesce(sum(csr) FILTER (ledger_month <= 6), 0) AS first_half_csr_revenue
FROM measured
GROUP BY ALL
