-- uses: read_prediction_report, described_lines
WITH booked AS (
    SELECT
        client AS client_number, bucket AS product_line_nm, recurring, ledger_year AS prediction_year,
        sum(amount) AS revenue
    FROM described_lines
    WHERE is_csr
    GROUP BY ALL
)
SELECT
    client_number, product_line_nm, client_size, recurring, prediction_probability,
    coalesce(revenue, 0) AS csr_revenue, (csr_revenue > 0.5)::INT AS label
FROM read_prediction_report
LEFT JOIN booked USING (client_number, product_line_nm, recurring, prediction_year)
WHERE client_number IS NOT NULL AND product_line_nm IS NOT NULL
    AND client_size IS NOT NULL AND prediction_probability IS NOT NULL
