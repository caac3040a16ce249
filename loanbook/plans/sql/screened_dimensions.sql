-- Every row of the four source-fed dimensions, with the reason for refusing it, if any.
-- Uses: dim_branch, dim_product, dim_officer, client_profiles
SELECT table_name, row_key, if(too_wide, 'width', NULL) AS reason
FROM (
    SELECT 'dim_branch', branch_code, length(branch_code) > 3 FROM dim_branch
    UNION ALL
    SELECT 'dim_product', product_code,
           length(product_code) > 3 OR length(rtrim(product_name, ' ')) > 60
    FROM dim_product
    UNION ALL
    SELECT 'dim_officer', officer_code, length(officer_code) > 6 OR length(officer_branch_code) > 3
    FROM dim_officer
    UNION ALL
    SELECT 'dim_client', member_code, length(member_code) > 10 FROM client_profiles
) AS dimension_rows(table_name, row_key, too_wide)
