-- uses: window_values
SELECT a.product_line_nm, a.feature AS feature_a, b.feature AS feature_b, corr(a.amount, b.amount) AS correlation
FROM window_values AS a
JOIN window_values AS b
    ON a.client_number = b.client_number AND a.product_line_nm IS NOT DISTINCT FROM b.product_line_nm
WHERE a.stage = 'refit' AND b.stage = 'refit' AND (a.place < b.place OR (a.place = b.place AND a.family < b.family))
GROUP BY ALL
HAVING min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount) AND abs(correlation) > 0.7
