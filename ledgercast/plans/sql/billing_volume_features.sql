-- uses: feature_totals
SELECT client AS client_number, product AS product_line_nm, COLUMNS('^ledger_|^volume_')
FROM feature_totals
WHERE target = 'ledger'
