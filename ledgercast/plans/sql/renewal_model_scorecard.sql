-- uses: read_prediction_report, described_lines
WITH held AS (
    SELECT client, bucket, recurring AS kind, ledger_year FROM described_lines WHERE is_csr
    GROUP BY ALL HAVING sum(amount) > 0.5
),
outcomes AS (
    SELECT
        if(pooled, NULL, recurring) AS recurring, if(pooled, NULL, product_line_nm) AS product_line_nm,
        if(pooled, NULL, client_size) AS client_size, prediction_probability,
        now.client IS NOT NULL AS renewed, earlier.client IS NOT NULL AS held_before
    FROM read_prediction_report
    LEFT JOIN held AS now ON now.client = client_number AND now.bucket = product_line_nm
        AND now.kind = recurring AND now.ledger_year = prediction_year
    LEFT JOIN held AS earlier ON earlier.client = client_number AND earlier.bucket = product_line_nm
        AND earlier.kind = recurring AND earlier.ledger_year = prediction_year - 1,
        (VALUES (false), (true)) AS levels(pooled)
    WHERE client_number IS NOT NULL AND product_line_nm IS NOT NULL
        AND client_size IS NOT NULL AND prediction_probability IS NOT NULL
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_model + count(*) OVER by_model) / 2 AS model_rank,
        (rank() OVER by_rule + count(*) OVER by_rule) / 2 AS rule_rank
    FROM outcomes
    WINDOW
        by_model AS (PARTITION BY recurring, product_line_nm, client_size ORDER BY prediction_probability),
        by_rule AS (PARTITION BY recurring, product_line_nm, client_size ORDER BY held_before)
),
totals AS (
    SELECT
        recurring, product_line_nm, client_size, count(*) AS scored_rows, count(*) FILTER (renewed) AS renewed_rows,
        sum(prediction_probability) AS expected_renewals,
        avg(model_rank) FILTER (renewed) AS model_rank, avg(rule_rank) FILTER (renewed) AS rule_rank
    FROM ranked
    GROUP BY ALL
)
SELECT
    * EXCLUDE (model_rank, rule_rank),
    (model_rank - (renewed_rows + 1) / 2) / nullif(scored_rows - renewed_rows, 0) AS auc,
    (rule_rank - (renewed_rows + 1) / 2) / nullif(scored_rows - renewed_rows, 0) AS baseline_auc
FROM totals
