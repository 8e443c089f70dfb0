-- uses: window_values
WITH tails AS (
    SELECT
        *,
        quantile_cont(amount::DOUBLE, 0.99) FILTER (stage = 'refit') OVER (PARTITION BY product_line_nm, feature) AS p99
    FROM window_values
    WHERE stage <> 'tune'
),
sets AS (
    SELECT
        product_line_nm, feature, stage, p99,
        count(*) FILTER (amount <> 0) / count(*) AS share,
        count(DISTINCT amount) AS kinds,
        bool_or(amount < 0) AND bool_or(amount = 0) AS signed,
        bool_or(amount <= 0) AND bool_or(amount > 0 AND amount <= p99) AND bool_or(amount > p99) AS filled
    FROM tails
    GROUP BY ALL
)
SELECT
    product_line_nm, feature,
    max(share) FILTER (stage = 'refit') AS nonzero_share,
    max(kinds) FILTER (stage = 'refit') AS train_distinct,
    max(kinds) FILTER (stage = 'score') AS test_distinct,
    max(p99) AS p99,
    CASE
        WHEN nonzero_share < 0.05 OR min(kinds) <= 5 THEN 'drop'
        WHEN nonzero_share < 0.4 THEN 'binary'
        WHEN nonzero_share = 0.4 OR nonzero_share > 0.6 THEN 'log'
        WHEN bool_and(signed) THEN 'signed_bins'
        WHEN bool_and(filled) THEN 'bins'
        ELSE 'binary'
    END AS encoding
FROM sets
GROUP BY 1, 2
