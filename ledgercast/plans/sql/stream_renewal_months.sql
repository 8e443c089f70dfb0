-- uses: described_lines
WITH monthly AS (
    SELECT client, bucket, recurring, ledger_year, ledger_month, sum(amount) AS revenue
    FROM described_lines
    WHERE is_renewal
    GROUP BY ALL
)
SELECT
    client AS client_number, bucket AS product_line_nm, recurring, ledger_year,
    if(sum(revenue) > 0, min(ledger_month) FILTER (revenue > 0), NULL) AS renewal_month,
    sum(revenue) AS renewal_revenue
FROM monthly
GROUP BY ALL
