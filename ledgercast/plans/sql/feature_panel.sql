-- uses: feature_totals, feature_breadth, feature_trends
-- All 30 features per slice, client, product and quarter.
SELECT
    t.*,
    num_client_subproducts,
    coalesce(client_nr_percentage, 0) AS client_nr_percentage,
    coalesce(client_avg_stickiness, 0) AS client_avg_stickiness,
    COLUMNS('_ratio_|_growth_rate_')
FROM feature_totals AS t
JOIN feature_breadth AS b ON b.slice = t.slice AND b.client = t.client AND b.period = t.period
JOIN feature_trends AS g
    ON g.slice = t.slice AND g.client = t.client AND g.period = t.period
    AND g.product IS NOT DISTINCT FROM t.product
