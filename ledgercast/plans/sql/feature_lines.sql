-- uses: described_lines, zoned_lines, consolidate_ledger
-- The CSR lines behind each feature table. Features are computed within a slice.
WITH bookings AS (
    SELECT c.*, client, bucket, recurring, ledger_quarter, period, c.net_revenue AS amount
    FROM consolidate_ledger AS c
    JOIN zoned_lines USING (load_order)
    WHERE is_csr AND closed
)
SELECT 'ledger' AS target, '' AS slice, product_line_nm AS product, * FROM described_lines WHERE is_csr
UNION ALL BY NAME SELECT 'forecast' AS target, sales_zone AS slice, product_line_nm AS product, * FROM bookings
UNION ALL BY NAME SELECT 'renewal' AS target, recurring::VARCHAR AS slice, bucket AS product, * FROM bookings
