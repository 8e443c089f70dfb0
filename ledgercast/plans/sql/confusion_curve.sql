-- uses: prediction_outcomes
WITH grid AS (
    SELECT range::INT AS step, if(range = 1999, 0.95::DOUBLE, 0.01 + range * 0.94::DOUBLE / 1999) AS threshold
    FROM range(2000)
)
SELECT
    recurring, product_line_nm, client_size, step, threshold,
    count(*) FILTER (label = 1 AND prediction_probability >= threshold) AS tp,
    count(*) FILTER (label = 0 AND prediction_probability >= threshold) AS fp,
    count(*) FILTER (label = 0 AND prediction_probability < threshold) AS tn,
    count(*) FILTER (label = 1 AND prediction_probability < threshold) AS fn,
    if(tp + fn = 0, 0, tp / (tp + fn)) AS tp_rate,
    if(tn + fp = 0, 0, tn / (tn + fp)) AS tn_rate
FROM prediction_outcomes, grid
GROUP BY 1, 2, 3, 4, 5
