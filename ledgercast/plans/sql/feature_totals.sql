-- uses: feature_lines
-- Revenue mix and billing volumes per slice, client, product and quarter.
WITH coded AS (
    SELECT
        *,
        regexp_replace(
            lower(COLUMNS('^(basis|duration|billing|entry)_')), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ) AS '\1'
    FROM feature_lines
)
SELECT
    target, slice, client, product, period, ledger_year, ledger_quarter,
    sum(if(non_recurring_flag, amount, 0)) AS non_recurring_revenue,
    sum(if(production_code = 'Renewal', amount, 0)) AS renewal_revenue,
    sum(if(production_code = 'New business', amount, 0)) AS new_business_revenue,
    sum(if(production_code = 'Expanded services', amount, 0)) AS expanded_services_revenue,
    sum(if(basis IN ('fee for services', 'fee in lieu of commission'), amount, 0)) AS fee_dollar_value,
    sum(if(basis IN ('fee for services', 'fee in lieu of commission'), 0, amount)) AS comm_dollar_value,
    sum(if(duration = 'annual policy', amount, 0)) AS annual_policy_dollar_value,
    sum(if(duration = 'policy period is more than 1 year', amount, 0)) AS multiyear_policy_dollar_value,
    count(revenue_id) FILTER (entry = 'journal entry' AND accrual_type_us = 'Y') AS volume_of_journals,
    count(revenue_id) FILTER (billing = 'original') AS volume_of_original_billings,
    count(revenue_id) FILTER (billing = 'other') AS volume_of_other_billings,
    count(revenue_id) FILTER (billing = 'endorsement') AS volume_of_endorsements,
    count(revenue_id) FILTER (billing = 'audit') AS volume_of_audits,
    count(revenue_id) FILTER (billing = 'cancellation') AS volume_of_cancellations,
    count(revenue_id) FILTER (billing = 'reporting') AS volume_of_reportings,
    count(revenue_id) FILTER (billing = 'installment') AS volume_of_installments,
    count(revenue_id) FILTER (billing = 'rewrite') AS volume_of_rewrites,
    count(revenue_id) FILTER (billing = 're-instatement') AS volume_of_reinstatements
FROM coded
GROUP BY ALL
