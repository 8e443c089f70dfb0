-- uses: read_ledger_exports
-- The export's lines of the ledger's current year.
SELECT * FROM read_ledger_exports WHERE ledger_year = (SELECT max(ledger_year) FROM revenue_ledger)
