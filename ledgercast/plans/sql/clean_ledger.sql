-- uses: described_lines, company_attributes_upsert
SELECT
    l.* EXCLUDE (recurring, client, bucket, ledger_quarter, period, is_csr, is_renewal, amount)
        REPLACE ('D_' || fcs_department_nr AS fcs_department_nr),
    industry,
    market_segment
FROM described_lines AS l
LEFT JOIN company_attributes_upsert AS c ON c.company_number = l.company_number
WHERE sales_zone IS NOT NULL
