-- uses: described_lines
SELECT
    ['client_number_product_line_nm', 'client_number', 'product_line_nm', 'overall']
        [grouping(client, product_line_nm) + 1] AS level_name,
    client AS client_number,
    product_line_nm,
    (SELECT max(ledger_year) FROM revenue_ledger) - ledger_year AS year_offset,
    ledger_quarter,
    sum(least(amount, 0)) AS reversal_revenue,
    count(invoice_date) AS invoiced_lines,
    last(billing_type ORDER BY load_order) FILTER (billing_type IS NOT NULL) AS last_billing_type
FROM described_lines
GROUP BY ledger_year, ledger_quarter, CUBE (client, product_line_nm)
