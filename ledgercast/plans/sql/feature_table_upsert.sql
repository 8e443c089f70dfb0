-- uses: loaded_ledger, revenue_mix_features
WITH coded AS (
    SELECT
        *,
        coalesce(net_revenue, 0) AS amount,
        regexp_replace(lower(COLUMNS('^(basis|duration)_')), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS '\1',
        product_subgroup_cd IN (FROM nr_subgroups) OR duration_cd = 'non-renewing policy' AS non_recurring
    FROM loaded_ledger
    WHERE production_code IN ('Renewal', 'New business', 'Expanded services')
),
merged AS (
    SELECT
        coalesce(client_number, 'missing_client') AS client_number, product_line_nm,
        ledger_year, (ledger_month + 2) // 3 AS ledger_quarter,
        sum(if(non_recurring, amount, 0)) AS non_recurring_revenue,
        sum(if(production_code = 'Renewal', amount, 0)) AS renewal_revenue,
        sum(if(production_code = 'New business', amount, 0)) AS new_business_revenue,
        sum(if(production_code = 'Expanded services', amount, 0)) AS expanded_services_revenue,
        sum(if(basis IN ('fee for services', 'fee in lieu of commission'), amount, 0)) AS fee_dollar_value,
        sum(if(basis IN ('fee for services', 'fee in lieu of commission'), 0, amount)) AS comm_dollar_value,
        sum(if(duration = 'annual policy', amount, 0)) AS annual_policy_dollar_value,
        sum(if(duration = 'policy period is more than 1 year', amount, 0)) AS multiyear_policy_dollar_value
    FROM coded
    GROUP BY ALL
),
changed AS (SELECT * FROM merged EXCEPT SELECT * FROM revenue_mix_features)
SELECT *, 'unchanged' AS change_type FROM (SELECT * FROM merged INTERSECT SELECT * FROM revenue_mix_features)
UNION ALL
SELECT c.*, if(s.client_number IS NULL, 'inserted', 'updated')
FROM changed AS c
LEFT JOIN revenue_mix_features AS s
    ON s.client_number = c.client_number AND s.product_line_nm IS NOT DISTINCT FROM c.product_line_nm
    AND s.ledger_year = c.ledger_year AND s.ledger_quarter = c.ledger_quarter
