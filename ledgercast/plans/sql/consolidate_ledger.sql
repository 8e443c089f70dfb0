-- uses: clean_ledger
SELECT
    min(load_order) AS load_order, ledger_year, ledger_month,
    coalesce(client_number, 'missing_client') AS client_number,
    product_line_cd, product_line_nm, production_code, fcs_department_nr, revenue_id, duration_cd,
    company_number, product_subgroup_nm, billing_type,
    coalesce(entry_mode, 'Missing') AS entry_mode,
    coalesce(basis_code, 'Missing') AS basis_code,
    coalesce(accrual_type_us, 'Missing') AS accrual_type_us,
    invoice_date, bill_effective_dt, cv_effective_dt, cv_expiration_dt, non_recurring_flag, sales_zone,
    coalesce(industry, 'Missing') AS industry,
    coalesce(market_segment, 'Missing') AS market_segment,
    coalesce(sum(net_revenue), 0) AS net_revenue,
    0.00 AS manual_adjustments,
    0.00 AS restatements
FROM clean_ledger
GROUP BY ALL
