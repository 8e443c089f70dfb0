-- uses: feature_trends
SELECT client AS client_number, product AS product_line_nm, COLUMNS('^ledger_|_ratio_')
FROM feature_trends
WHERE target = 'ledger'
