-- uses: current_export
-- The ledger with its current year replaced by the export.
SELECT *, 'stored' AS origin FROM revenue_ledger WHERE ledger_year NOT IN (SELECT ledger_year FROM current_export)
UNION ALL BY NAME
SELECT *, 'export' AS origin FROM current_export
