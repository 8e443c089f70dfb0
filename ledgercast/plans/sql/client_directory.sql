SELECT
    coalesce(client_number, 'missing_client') AS client_number,
    first(client_nm ORDER BY load_order) AS client_name,
    first(company_number ORDER BY load_order) AS company_number,
    min(load_order) AS first_load_order,
    count(DISTINCT client_nm) AS name_variants,
    count(DISTINCT company_number) AS company_variants,
    count(*) AS line_count
FROM revenue_ledger
GROUP BY 1
