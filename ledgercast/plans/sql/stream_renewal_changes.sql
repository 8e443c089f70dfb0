-- uses: described_lines
WITH deliveries AS (
    SELECT batch, low + (high - low) * (batch + 1) // 3 AS last_load_order
    FROM (SELECT min(load_order)::HUGEINT AS low, max(load_order) AS high FROM revenue_ledger), range(3) AS r(batch)
),
monthly AS (
    SELECT client, bucket, recurring, ledger_year, batch, ledger_month, sum(amount) AS revenue
    FROM described_lines
    JOIN deliveries ON load_order <= last_load_order
    WHERE is_renewal
    GROUP BY ALL
),
states AS (
    SELECT
        client, bucket, recurring, ledger_year, batch,
        if(sum(revenue) > 0, min(ledger_month) FILTER (revenue > 0), NULL) AS renewal_month,
        sum(revenue) AS renewal_revenue
    FROM monthly
    GROUP BY ALL
),
steps AS (
    SELECT
        *,
        lag(renewal_month) OVER (PARTITION BY client, bucket, recurring, ledger_year ORDER BY batch) AS previous_month
    FROM states
)
SELECT
    client AS client_number, bucket AS product_line_nm, recurring, ledger_year, batch,
    CASE
        WHEN previous_month IS NULL THEN 'set' WHEN renewal_month IS NULL THEN 'withdrawn' ELSE 'moved'
    END AS change_type,
    previous_month, renewal_month, renewal_revenue
FROM steps
WHERE previous_month IS DISTINCT FROM renewal_month
