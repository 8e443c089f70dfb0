-- uses: clean_ledger
SELECT
    load_order, ledger_year, ledger_month, client_number, fcs_department_nr, net_revenue,
    non_recurring_flag, sales_zone, industry, market_segment
FROM clean_ledger
