-- uses: feature_lines
-- Breadth features per slice, client and quarter.
WITH spread AS (
    SELECT
        *,
        count(DISTINCT product_subgroup_nm) OVER (PARTITION BY slice, period, client) AS num_client_subproducts,
        count(DISTINCT product) OVER (PARTITION BY slice, period, company_number)
            / nullif(count(DISTINCT product) OVER book, 0) * 100 AS scaled,
        100 * (sum(if(non_recurring_flag, amount, 0)) OVER book)::DOUBLE
            / nullif(sum(if(production_code = 'Renewal', 0, amount)) OVER book, 0)::DOUBLE AS client_nr_percentage
    FROM feature_lines
    WINDOW book AS (PARTITION BY slice, period)
    QUALIFY row_number() OVER (PARTITION BY slice, period, client ORDER BY load_order) = 1
)
SELECT
    target, slice, client, period, ledger_year, ledger_quarter, company_number, num_client_subproducts,
    CASE
        WHEN company_number IS NULL THEN NULL
        WHEN scaled % 1 = 0.5 THEN 2 * round(scaled / 2) / 100
        ELSE round(scaled) / 100
    END AS client_avg_stickiness,
    client_nr_percentage
FROM spread
