SELECT
    coalesce(client_number, 'missing_client') AS client_number,
    first(client_nm ORDER BY load_order) FILTER (client_nm IS NOT NULL) AS client_nm,
    first(company_number ORDER BY load_order) FILTER (company_number IS NOT NULL) AS company_number,
    first(client_level2_cd ORDER BY load_order) FILTER (client_level2_cd IS NOT NULL) AS client_level2_cd,
    first(client_level3_cd ORDER BY load_order) FILTER (client_level3_cd IS NOT NULL) AS client_level3_cd
FROM revenue_ledger
GROUP BY 1
