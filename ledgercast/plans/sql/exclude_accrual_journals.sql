WITH marked AS (
    SELECT
        *,
        coalesce(
            regexp_full_match(lower(entry_mode), '[\pZ\t-\r\x85]*journal entry[\pZ\t-\r\x85]*')
            AND accrual_type_us = 'Y',
            false
        ) AS excluded
    FROM revenue_ledger
)
SELECT
    ledger_year,
    ledger_month,
    count(*) FILTER (NOT excluded) AS kept_lines,
    count(*) FILTER (excluded) AS excluded_lines,
    coalesce(sum(net_revenue) FILTER (NOT excluded), 0) AS kept_revenue,
    coalesce(sum(net_revenue) FILTER (excluded), 0) AS excluded_revenue
FROM marked
GROUP BY ALL
