-- uses: revenue_history
-- The forecast training windows, one row per value.
SELECT
    client_number, product_line_nm, stage, age - shift AS place, feature AS family,
    feature || '_p' || (age - shift) AS feature, amount
FROM revenue_history
JOIN (VALUES ('tune', 8), ('refit', 4), ('score', 0)) AS stages(stage, shift) ON age - shift BETWEEN 0 AND 7
