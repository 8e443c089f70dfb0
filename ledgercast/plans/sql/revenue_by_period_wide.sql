-- uses: closed_lines
SELECT
    client AS client_number,
    product_line_nm,
    sum(if(is_renewal AND age = 0 AND ledger_quarter = 1, amount, 0)) AS renewal_revenue_year_0_q1,
    sum(if(is_renewal AND age = 0 AND ledger_quarter = 2, amount, 0)) AS renewal_revenue_year_0_q2,
    sum(if(is_renewal AND age = 0 AND ledger_quarter = 3, amount, 0)) AS renewal_revenue_year_0_q3,
    sum(if(is_renewal AND age = 0 AND ledger_quarter = 4, amount, 0)) AS renewal_revenue_year_0_q4,
    sum(if(is_renewal AND age = 1 AND ledger_quarter = 1, amount, 0)) AS renewal_revenue_year_1_q1,
    sum(if(is_renewal AND age = 1 AND ledger_quarter = 2, amount, 0)) AS renewal_revenue_year_1_q2,
    sum(if(is_renewal AND age = 1 AND ledger_quarter = 3, amount, 0)) AS renewal_revenue_year_1_q3,
    sum(if(is_renewal AND age = 1 AND ledger_quarter = 4, amount, 0)) AS renewal_revenue_year_1_q4,
    sum(if(is_renewal AND age = 2 AND ledger_quarter = 1, amount, 0)) AS renewal_revenue_year_2_q1,
    sum(if(is_renewal AND age = 2 AND ledger_quarter = 2, amount, 0)) AS renewal_revenue_year_2_q2,
    sum(if(is_renewal AND age = 2 AND ledger_quarter = 3, amount, 0)) AS renewal_revenue_year_2_q3,
    sum(if(is_renewal AND age = 2 AND ledger_quarter = 4, amount, 0)) AS renewal_revenue_year_2_q4,
    sum(if(is_renewal AND age = 3 AND ledger_quarter = 1, amount, 0)) AS renewal_revenue_year_3_q1,
    sum(if(is_renewal AND age = 3 AND ledger_quarter = 2, amount, 0)) AS renewal_revenue_year_3_q2,
    sum(if(is_renewal AND age = 3 AND ledger_quarter = 3, amount, 0)) AS renewal_revenue_year_3_q3,
    sum(if(is_renewal AND age = 3 AND ledger_quarter = 4, amount, 0)) AS renewal_revenue_year_3_q4,
    sum(if(is_renewal AND age = 4 AND ledger_quarter = 1, amount, 0)) AS renewal_revenue_year_4_q1,
    sum(if(is_renewal AND age = 4 AND ledger_quarter = 2, amount, 0)) AS renewal_revenue_year_4_q2,
    sum(if(is_renewal AND age = 4 AND ledger_quarter = 3, amount, 0)) AS renewal_revenue_year_4_q3,
    sum(if(is_renewal AND age = 4 AND ledger_quarter = 4, amount, 0)) AS renewal_revenue_year_4_q4,
    count(*) FILTER (age = 0 AND ledger_quarter = 1) AS line_count_year_0_q1,
    count(*) FILTER (age = 0 AND ledger_quarter = 2) AS line_count_year_0_q2,
    count(*) FILTER (age = 0 AND ledger_quarter = 3) AS line_count_year_0_q3,
    count(*) FILTER (age = 0 AND ledger_quarter = 4) AS line_count_year_0_q4,
    count(*) FILTER (age = 1 AND ledger_quarter = 1) AS line_count_year_1_q1,
    count(*) FILTER (age = 1 AND ledger_quarter = 2) AS line_count_year_1_q2,
    count(*) FILTER (age = 1 AND ledger_quarter = 3) AS line_count_year_1_q3,
    count(*) FILTER (age = 1 AND ledger_quarter = 4) AS line_count_year_1_q4,
    count(*) FILTER (age = 2 AND ledger_quarter = 1) AS line_count_year_2_q1,
    count(*) FILTER (age = 2 AND ledger_quarter = 2) AS line_count_year_2_q2,
    count(*) FILTER (age = 2 AND ledger_quarter = 3) AS line_count_year_2_q3,
    count(*) FILTER (age = 2 AND ledger_quarter = 4) AS line_count_year_2_q4,
    count(*) FILTER (age = 3 AND ledger_quarter = 1) AS line_count_year_3_q1,
    count(*) FILTER (age = 3 AND ledger_quarter = 2) AS line_count_year_3_q2,
    count(*) FILTER (age = 3 AND ledger_quarter = 3) AS line_count_year_3_q3,
    count(*) FILTER (age = 3 AND ledger_quarter = 4) AS line_count_year_3_q4,
    count(*) FILTER (age = 4 AND ledger_quarter = 1) AS line_count_year_4_q1,
    count(*) FILTER (age = 4 AND ledger_quarter = 2) AS line_count_year_4_q2,
    count(*) FILTER (age = 4 AND ledger_quarter = 3) AS line_count_year_4_q3,
    count(*) FILTER (age = 4 AND ledger_quarter = 4) AS line_count_year_4_q4
FROM (SELECT *, as_of // 4 - ledger_year AS age FROM closed_lines WHERE is_csr)
GROUP BY ALL
