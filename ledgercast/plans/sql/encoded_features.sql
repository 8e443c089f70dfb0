-- uses: window_values, sparsity_rules
SELECT
    client_number, v.product_line_nm, stage, v.feature, encoding,
    CASE
        WHEN encoding = 'log' THEN ln(abs(amount) + 0.001) * sign(amount + 0.0001)
        WHEN encoding = 'signed_bins' AND amount < 0 THEN -1
        WHEN amount <= 0 THEN 0
        WHEN encoding = 'binary' OR amount <= p99 THEN 1
        ELSE 2
    END AS encoded_value
FROM window_values AS v
JOIN sparsity_rules AS r ON r.feature = v.feature AND r.product_line_nm IS NOT DISTINCT FROM v.product_line_nm
WHERE stage <> 'tune' AND encoding <> 'drop'
