-- uses: loaded_ledger, year_end_rollover
-- The loaded ledger without its retired years.
SELECT * EXCLUDE (origin) FROM loaded_ledger WHERE ledger_year IN (SELECT ledger_year FROM year_end_rollover WHERE retained)
