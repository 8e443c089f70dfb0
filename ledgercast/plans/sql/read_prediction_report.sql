WITH numbers AS (
    SELECT
        client_number, client_name, product_line_nm, client_size, recurring,
        nullif(regexp_extract(COLUMNS('prediction|threshold|month'), '^-?[0-9]+(\.[0-9]+)?$'), '')
    FROM stored_predictions
)
SELECT * REPLACE (
    coalesce(lower(recurring) = 'true', false) AS recurring,
    try_cast(split_part(prediction_year, '.', 1) AS INT) AS prediction_year,
    prediction::DOUBLE AS prediction,
    prediction_probability::DOUBLE AS prediction_probability,
    optimal_threshold::DOUBLE AS optimal_threshold,
    try_cast(split_part(py_renewal_month, '.', 1) AS INT) AS py_renewal_month,
    try_cast(split_part(cy_renewal_month, '.', 1) AS INT) AS cy_renewal_month
)
FROM numbers
