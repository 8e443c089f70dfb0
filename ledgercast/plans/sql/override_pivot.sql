-- uses: clean_plan_extract, zoned_lines
WITH aged AS (
    SELECT *, (SELECT max(ledger_year) FROM zoned_lines) - plan_year AS age, coalesce(nr_override, 0) AS amount
    FROM clean_plan_extract
    WHERE client_number IS NOT NULL AND plan_year IS NOT NULL AND plan_quarter IS NOT NULL
)
SELECT
    sales_zone, client_number, product_line_nm,
    sum(if(age = 0 AND plan_quarter = 1, amount, 0)) AS adjustments_year_0_q1,
    sum(if(age = 0 AND plan_quarter = 2, amount, 0)) AS adjustments_year_0_q2,
    sum(if(age = 0 AND plan_quarter = 3, amount, 0)) AS adjustments_year_0_q3,
    sum(if(age = 0 AND plan_quarter = 4, amount, 0)) AS adjustments_year_0_q4,
    sum(if(age = 1 AND plan_quarter = 1, amount, 0)) AS adjustments_year_1_q1,
    sum(if(age = 1 AND plan_quarter = 2, amount, 0)) AS adjustments_year_1_q2,
    sum(if(age = 1 AND plan_quarter = 3, amount, 0)) AS adjustments_year_1_q3,
    sum(if(age = 1 AND plan_quarter = 4, amount, 0)) AS adjustments_year_1_q4,
    sum(if(age = 2 AND plan_quarter = 1, amount, 0)) AS adjustments_year_2_q1,
    sum(if(age = 2 AND plan_quarter = 2, amount, 0)) AS adjustments_year_2_q2,
    sum(if(age = 2 AND plan_quarter = 3, amount, 0)) AS adjustments_year_2_q3,
    sum(if(age = 2 AND plan_quarter = 4, amount, 0)) AS adjustments_year_2_q4,
    sum(if(age = 3 AND plan_quarter = 1, amount, 0)) AS adjustments_year_3_q1,
    sum(if(age = 3 AND plan_quarter = 2, amount, 0)) AS adjustments_year_3_q2,
    sum(if(age = 3 AND plan_quarter = 3, amount, 0)) AS adjustments_year_3_q3,
    sum(if(age = 3 AND plan_quarter = 4, amount, 0)) AS adjustments_year_3_q4,
    sum(if(age = 4 AND plan_quarter = 1, amount, 0)) AS adjustments_year_4_q1,
    sum(if(age = 4 AND plan_quarter = 2, amount, 0)) AS adjustments_year_4_q2,
    sum(if(age = 4 AND plan_quarter = 3, amount, 0)) AS adjustments_year_4_q3,
    sum(if(age = 4 AND plan_quarter = 4, amount, 0)) AS adjustments_year_4_q4
FROM aged
GROUP BY ALL
