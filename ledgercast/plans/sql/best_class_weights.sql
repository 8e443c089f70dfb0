-- uses: confusion_curve
WITH best AS (
    SELECT
        *,
        (1 + 11 * tn_index) * tn * greatest(tp + fn, 1) + (1 + 11 * tp_index) * tp * greatest(tn + fp, 1) AS points
    FROM confusion_curve, range(10) AS negative(tn_index), range(10) AS positive(tp_index)
    QUALIFY row_number() OVER (
        PARTITION BY recurring, product_line_nm, client_size, tn_index, tp_index ORDER BY points DESC, step
    ) = 1
)
SELECT
    recurring, product_line_nm, client_size, tn_index::INT AS tn_index, tp_index::INT AS tp_index,
    (0.1 + 1.1 * tn_index)::DOUBLE AS weight_tn,
    (0.1 + 1.1 * tp_index)::DOUBLE AS weight_tp,
    if(points > 0, threshold, 0.5) AS optimal_threshold,
    weight_tn * tn_rate + weight_tp * tp_rate AS score,
    row_number() OVER (
        PARTITION BY recurring, product_line_nm, client_size ORDER BY points DESC, tn_index, tp_index
    ) = 1 AS is_best
FROM best
