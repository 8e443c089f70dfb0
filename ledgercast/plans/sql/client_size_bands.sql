-- uses: closed_lines
SELECT
    client AS client_number, recurring, (as_of // 4 - age)::INT AS band_year,
    sum(if(ledger_year = as_of // 4 - age, amount, 0)) AS csr_revenue,
    CASE WHEN csr_revenue > 250000 THEN 'large' WHEN csr_revenue > 10000 THEN 'medium' ELSE 'small' END AS client_size
FROM closed_lines, range(1, 3) AS ages(age)
WHERE is_csr
GROUP BY 1, 2, 3
