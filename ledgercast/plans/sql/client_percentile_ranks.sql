-- uses: described_lines
WITH yearly AS (
    SELECT
        client AS client_number, y.ledger_year,
        sum(if(is_renewal AND l.ledger_year = y.ledger_year, amount, 0)) AS renewal_revenue,
        max(net_revenue) FILTER (is_renewal AND l.ledger_year = y.ledger_year) AS largest_renewal
    FROM described_lines AS l, (SELECT DISTINCT ledger_year FROM revenue_ledger) AS y
    GROUP BY ALL
)
SELECT
    *,
    50 * (rank() OVER by_total + count(*) OVER by_total) / count(*) OVER all_clients AS renewal_percentile,
    CASE WHEN largest_renewal IS NOT NULL THEN
        50 * (rank() OVER by_largest + count(*) OVER by_largest) / count(largest_renewal) OVER all_clients
    END AS largest_percentile
FROM yearly
WINDOW
    all_clients AS (PARTITION BY ledger_year),
    by_total AS (PARTITION BY ledger_year ORDER BY renewal_revenue),
    by_largest AS (PARTITION BY ledger_year ORDER BY largest_renewal NULLS LAST)
