-- uses: closed_lines, product_buckets, client_size_bands
WITH placed AS (
    SELECT
        *,
        as_of // 4 - age AS target_year,
        target_year * 4 - 1 - period AS place,
        if(bucket = product_bucket, amount, 0) AS own
    FROM closed_lines, product_buckets, (VALUES ('tune', 2), ('refit', 1), ('score', 0)) AS stages(stage, age)
    WHERE is_csr
)
SELECT
    client AS client_number, p.recurring, product_bucket AS product_line_nm, stage, client_size, target_year,
    sum(if(place = 0, amount, 0)) AS client_csr_p0, sum(if(place = 0, own, 0)) AS product_csr_p0,
    sum(if(place = 1, amount, 0)) AS client_csr_p1, sum(if(place = 1, own, 0)) AS product_csr_p1,
    sum(if(place = 2, amount, 0)) AS client_csr_p2, sum(if(place = 2, own, 0)) AS product_csr_p2,
    sum(if(place = 3, amount, 0)) AS client_csr_p3, sum(if(place = 3, own, 0)) AS product_csr_p3,
    sum(if(place = 4, amount, 0)) AS client_csr_p4, sum(if(place = 4, own, 0)) AS product_csr_p4,
    sum(if(place = 5, amount, 0)) AS client_csr_p5, sum(if(place = 5, own, 0)) AS product_csr_p5,
    sum(if(place = 6, amount, 0)) AS client_csr_p6, sum(if(place = 6, own, 0)) AS product_csr_p6,
    sum(if(place = 7, amount, 0)) AS client_csr_p7, sum(if(place = 7, own, 0)) AS product_csr_p7,
    if(stage = 'score', NULL, (sum(if(ledger_year = target_year, own, 0)) > 0.5)::INT) AS label
FROM placed AS p
JOIN client_size_bands AS b
    ON b.client_number = client AND b.recurring = p.recurring AND band_year = as_of // 4 - greatest(age, 1)
GROUP BY 1, 2, 3, 4, 5, 6
