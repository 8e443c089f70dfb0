SELECT company_number, industry, market_segment, load_order
FROM (
    SELECT * REPLACE (
        if(company_number = 'CN00000000', 'unknown', industry) AS industry,
        if(company_number = 'CN00000000', 'unknown', market_segment) AS market_segment
    )
    FROM company_map
)
WHERE country_cd = 'US' AND company_number IS NOT NULL AND industry IS NOT NULL AND market_segment IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_number ORDER BY load_order DESC) = 1
