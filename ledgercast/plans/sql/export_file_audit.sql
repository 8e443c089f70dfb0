-- uses: export_records
SELECT
    file_id,
    count(record) AS record_count,
    count(record) FILTER (NOT fits) AS wrong_width,
    count(record) FILTER (fits AND NOT valid) AS bad_period,
    count(record) FILTER (valid) AS accepted,
    coalesce(sum(bad_amounts) FILTER (valid), 0)::BIGINT AS bad_amounts,
    coalesce(sum(bad_dates) FILTER (valid), 0)::BIGINT AS bad_dates,
    coalesce(sum(f['revenue in local currency'].amount) FILTER (valid), 0) AS net_revenue
FROM ledger_exports
LEFT JOIN export_records USING (file_id)
GROUP BY file_id
