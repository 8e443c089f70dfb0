-- uses: export_fields
-- Every export record as a map from header to text, number and date, and whether it is accepted.
WITH typed AS (
    SELECT
        *,
        if(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?'), text, NULL) AS number,
        try_cast(split_part(number, '.', 1) AS INT) AS whole,
        try_cast(number AS DECIMAL(18, 2)) AS amount,
        if(text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND text >= '0001', try_cast(text AS DATE), NULL) AS day
    FROM export_fields
),
records AS (
    SELECT
        file_id, record, fits,
        map_from_entries(list((header, {'text': text, 'whole': whole, 'amount': amount, 'day': day}))) AS f,
        count(text) FILTER (header = 'revenue in local currency' AND amount IS NULL) AS bad_amounts,
        count(text) FILTER (header LIKE '% date' AND day IS NULL) AS bad_dates
    FROM typed
    GROUP BY ALL
)
SELECT
    *,
    coalesce(fits AND f['year'].whole BETWEEN 1000 AND 9999 AND f['month'].whole BETWEEN 1 AND 12, false) AS valid
FROM records
