-- uses: zoned_lines
SELECT
    sales_zone, product_line_nm, ledger_year, ledger_quarter,
    sum(if(is_csr, amount, 0)) AS csr_revenue, sum(if(is_renewal, amount, 0)) AS renewal_revenue
FROM zoned_lines
WHERE closed
GROUP BY ALL
