-- uses: confusion_curve
SELECT
    recurring, product_line_nm, client_size,
    if(tp + tn > 0, step, NULL) AS step,
    if(tp + tn > 0, threshold, 0.5) AS optimal_threshold,
    tp_rate, tn_rate, tp_rate + tn_rate AS score, tp + fp + tn + fn AS scored_rows
FROM confusion_curve
QUALIFY row_number() OVER (
    PARTITION BY recurring, product_line_nm, client_size
    ORDER BY tp * greatest(tn + fp, 1) + tn * greatest(tp + fn, 1) DESC, threshold
) = 1
