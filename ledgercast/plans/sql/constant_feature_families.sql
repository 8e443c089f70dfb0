-- uses: revenue_history
WITH quarters AS (
    SELECT product_line_nm, feature, age, bool_and(in_past_year) AND min(amount) = max(amount) AS constant
    FROM revenue_history
    GROUP BY ALL
)
SELECT product_line_nm, feature, (count(*) FILTER (constant))::INT AS constant_quarters, bool_or(constant) AS dropped
FROM quarters
GROUP BY ALL
