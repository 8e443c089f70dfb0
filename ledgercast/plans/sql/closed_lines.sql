-- uses: described_lines
-- The ledger's lines up to its as-of quarter.
SELECT *, max(period) OVER () AS as_of
FROM described_lines
WHERE period <= (
    SELECT max(period)
    FROM (SELECT period FROM described_lines GROUP BY period HAVING count(DISTINCT ledger_month) = 3)
)
