-- uses: window_values
WITH bands AS (
    SELECT
        product_line_nm, feature, (sign(amount) * ceil(ln(1 + abs(amount::DOUBLE))))::INT AS band,
        count(*) FILTER (stage = 'refit') AS training, count(*) FILTER (stage = 'score') AS scoring
    FROM window_values
    WHERE stage <> 'tune'
    GROUP BY 1, 2, 3
),
shares AS (
    SELECT
        *,
        (training + 0.5) / sum(training + 0.5) OVER whole AS expected,
        (scoring + 0.5) / sum(scoring + 0.5) OVER whole AS observed,
        sum(scoring) OVER below / sum(scoring) OVER whole - sum(training) OVER below / sum(training) OVER whole AS gap,
        greatest(count(*) OVER whole - 1, 1) AS freedom
    FROM bands
    WINDOW
        whole AS (PARTITION BY product_line_nm, feature),
        below AS (PARTITION BY product_line_nm, feature ORDER BY band)
)
SELECT
    product_line_nm, feature,
    sum(training)::BIGINT AS training_rows,
    sum(scoring)::BIGINT AS scoring_rows,
    sum(if(band = 0, 0, training)) / training_rows AS training_nonzero_share,
    sum(if(band = 0, 0, scoring)) / scoring_rows AS scoring_nonzero_share,
    sum((observed - expected) * ln(observed / expected)) AS stability_index,
    (1 / training_rows + 1 / scoring_rows)
        * freedom * pow(1 - 2 / (9 * freedom) + 3.09 * sqrt(2 / (9 * freedom)), 3) AS chance_index,
    max(abs(gap)) AS largest_gap,
    stability_index > greatest(chance_index, 0.25) AS drifted
FROM shares
GROUP BY product_line_nm, feature, freedom
