-- uses: feature_breadth
SELECT client AS client_number, * EXCLUDE (target, slice, client, period)
FROM feature_breadth
WHERE target = 'ledger'
