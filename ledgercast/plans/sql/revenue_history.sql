-- uses: revenue_mix_features, closed_lines
-- Every revenue feature of every client and product in every closed quarter, gaps as 0.
WITH last_closed AS (SELECT max(as_of) AS as_of FROM closed_lines),
booked AS (
    SELECT *, as_of - (ledger_year * 4 + ledger_quarter - 1) AS age
    FROM (UNPIVOT revenue_mix_features ON COLUMNS('_revenue$|_value$') INTO NAME feature VALUE amount), last_closed
    WHERE age >= 0
),
ages AS (SELECT age FROM booked UNION SELECT * FROM range(16))
SELECT
    e.*,
    ages.age,
    coalesce(amount, 0) AS amount,
    ages.age IN (SELECT age FROM booked WHERE ledger_year < as_of // 4) AS in_past_year
FROM (SELECT DISTINCT client_number, product_line_nm, feature FROM booked) AS e
JOIN ages ON true
LEFT JOIN booked AS b
    ON b.client_number = e.client_number AND b.product_line_nm IS NOT DISTINCT FROM e.product_line_nm
    AND b.feature = e.feature AND b.age = ages.age
