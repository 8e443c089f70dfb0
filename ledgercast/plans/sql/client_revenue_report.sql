-- uses: zoned_lines, read_prediction_report
WITH sizes AS (
    SELECT
        if(client_number = 'Missing', 'missing_client', client_number) AS client, recurring,
        min(client_size) AS client_size
    FROM read_prediction_report
    GROUP BY ALL
)
SELECT
    client AS client_number, bucket AS product_line_nm, recurring, y.ledger_year,
    sum(if(is_csr AND l.ledger_year = y.ledger_year, amount, 0)) AS csr_revenue,
    sum(if(is_renewal AND l.ledger_year = y.ledger_year, amount, 0)) AS renewal_revenue,
    client_size
FROM zoned_lines AS l
LEFT JOIN sizes USING (client, recurring), (SELECT DISTINCT ledger_year FROM zoned_lines WHERE closed) AS y
WHERE closed
GROUP BY ALL
