-- uses: described_lines
-- The lines of the sales zones, with their as-of quarter.
WITH kept AS (SELECT * FROM described_lines WHERE sales_zone IS NOT NULL),
complete AS (SELECT period FROM kept GROUP BY period HAVING count(DISTINCT ledger_month) = 3)
SELECT
    *,
    (SELECT max(period) FROM complete) AS as_of,
    coalesce(period <= (SELECT max(period) FROM complete), false) AS closed
FROM kept
