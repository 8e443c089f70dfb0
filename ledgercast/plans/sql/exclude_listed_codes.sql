SELECT load_order, revenue_id, client_number, product_subgroup_cd, production_code, net_revenue
FROM revenue_ledger AS l
WHERE production_code IS DISTINCT FROM 'Unknown'
    AND NOT EXISTS (SELECT 1 FROM nr_subgroups AS n WHERE n.product_subgroup_cd = l.product_subgroup_cd)
