-- uses: zoned_lines, clean_plan_extract
WITH stacked AS (
    SELECT
        sales_zone, client AS client_number, product_line_nm, production_code,
        if(recurring, 'Recurring', 'Non Recurring') AS recurring_type,
        ledger_year, ledger_month, amount AS booked, 0 AS adjusted, 0 AS restated
    FROM zoned_lines
    UNION ALL
    SELECT
        sales_zone, coalesce(client_number, 'missing_client'), product_line_nm, production_code,
        CASE
            WHEN contains(account_name, 'Non Recurring') THEN 'Non Recurring'
            WHEN contains(account_name, 'Recurring') THEN 'Recurring'
            ELSE 'Missing'
        END,
        plan_year, plan_month, 0, coalesce(manual_adjustments, 0), coalesce(restatements, 0)
    FROM clean_plan_extract
    JOIN plan_extract USING (load_order)
    WHERE plan_year IS NOT NULL AND plan_month IS NOT NULL
)
SELECT
    * EXCLUDE (booked, adjusted, restated),
    sum(booked) AS net_revenue,
    sum(adjusted) AS manual_adjustments,
    sum(restated) AS restatements,
    sum(booked) + sum(adjusted) + sum(restated) AS adjusted_revenue
FROM stacked
GROUP BY ALL
