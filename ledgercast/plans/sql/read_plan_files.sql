WITH records AS (
    SELECT
        if(file_name LIKE '%.txt', chr(9), ',') AS separator,
        unnest(regexp_extract_all(
            if(file_name LIKE '%.txt', regexp_replace(file_text, '^[^\n]*', ''), file_text[16:]),
            '(?:[^"\r\n]|"[^"]*")+'
        )[2:]) AS record
    FROM plan_files
),
fields AS (
    SELECT
        regexp_extract_all(record || separator, replace('("(?:[^"]|"")*"|[^,]*),', ',', separator), 1) AS raw,
        [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS texts,
        [if(x SIMILAR TO '-?[0-9]+(\.[0-9]+)?', try_cast(x AS DECIMAL(18, 2)), NULL) FOR x IN texts] AS amounts
    FROM records
)
SELECT
    texts[1] AS plan_model, texts[2] AS planning_year, texts[3] AS country_code, texts[4] AS client_code,
    texts[5] AS department_code, texts[6] AS product_code, texts[7] AS time_label, texts[8] AS account_name,
    amounts[9] AS master_actuals, amounts[10] AS system_actuals, amounts[11] AS manual_adjustments,
    amounts[12] AS restatements, amounts[13] AS projected, amounts[14] AS nr_override,
    amounts[15] AS nr_override_offset, amounts[16] AS final_values
FROM fields
WHERE len(texts) = 17
