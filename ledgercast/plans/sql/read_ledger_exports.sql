-- uses: export_records
SELECT
    f['revenue_id'].text AS revenue_id,
    f['year'].whole AS ledger_year,
    f['month'].whole AS ledger_month,
    f['local client id'].text AS client_number,
    f['duration code'].text AS duration_cd,
    f['company number'].text AS company_number,
    f['product line name'].text AS product_line_nm,
    f['product line code'].text AS product_line_cd,
    f['product group name'].text AS product_group_nm,
    f['product group code'].text AS product_group_cd,
    f['product subgroup name'].text AS product_subgroup_nm,
    f['product subgroup code'].text AS product_subgroup_cd,
    f['production code'].text AS production_code,
    f['level 3 code'].text AS client_level3_cd,
    f['level 2 code'].text AS client_level2_cd,
    f['bill type code'].text AS billing_type,
    f['local client name'].text AS client_nm,
    f['reporting country code'].text AS country_cd,
    f['revenue in local currency'].amount AS net_revenue,
    f['local revenue department'].text AS fcs_department_nr,
    f['rc department name'].text AS fcs_department_nm,
    f['rc_dept'].text AS fcs_department_cd,
    f['entry mode'].text AS entry_mode,
    f['basis code'].text AS basis_code,
    f['accrual indicator - us only'].text AS accrual_type_us,
    f['invoice date'].day AS invoice_date,
    f['bill efective date'].day AS bill_effective_dt,
    f['coverage effective date'].day AS cv_effective_dt,
    f['coverage expiration date'].day AS cv_expiration_dt,
    f['level 1 country code'].text AS country_cd_l1,
    f['level 4 product code'].text AS product_cd_l4
FROM export_records
WHERE valid
