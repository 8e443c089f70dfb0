-- uses: described_lines
SELECT
    load_order,
    net_revenue,
    sum(amount) OVER (PARTITION BY period, client) AS client_total,
    sum(amount) OVER (PARTITION BY period, product_line_nm) AS product_total,
    sum(amount) OVER (PARTITION BY period, client, product_line_nm) AS client_product_total
FROM described_lines
