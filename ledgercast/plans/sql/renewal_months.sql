-- uses: account_months
SELECT * EXCLUDE (scope, prediction_year, py_revenue)
FROM account_months
WHERE scope = 'ledger' AND prediction_year = (SELECT max(ledger_year) FROM revenue_ledger)
