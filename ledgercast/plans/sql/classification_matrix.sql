-- uses: feature_panel
SELECT
    client AS client_number, slice = 'true' AS recurring, ledger_year, ledger_quarter,
    sum(COLUMNS('_revenue$|_value$')),
    sum(COLUMNS('^volume_|^num_'))::BIGINT,
    sum(client_nr_percentage) AS client_nr_percentage,
    round(sum(COLUMNS('_stickiness$|_ratio_|_growth_rate_')), 2) + 0.0,
    sum(if(product = 'Casualty', fee_dollar_value + comm_dollar_value, 0)) AS casualty_csr_revenue,
    sum(if(product = 'FINPRO', fee_dollar_value + comm_dollar_value, 0)) AS finpro_csr_revenue,
    sum(if(product = 'Property', fee_dollar_value + comm_dollar_value, 0)) AS property_csr_revenue,
    sum(if(product = 'Surety', fee_dollar_value + comm_dollar_value, 0)) AS surety_csr_revenue,
    sum(if(product = 'Others', fee_dollar_value + comm_dollar_value, 0)) AS others_csr_revenue
FROM feature_panel
WHERE target = 'renewal'
GROUP BY 1, 2, 3, 4
