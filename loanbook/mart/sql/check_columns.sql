-- Uses: fact_rows, dim_branch, dim_product, dim_officer, client_profiles
SELECT table_name, column_name, max_width, required,
       count(*) FILTER (content IS NULL) AS null_count,
       count(*) FILTER (length(rtrim(content, ' ')) > max_width) AS too_long,
       max(length(rtrim(content, ' ')))::INT AS longest
FROM (
    SELECT 'dim_branch', 'branch_code', 3, true, branch_code FROM dim_branch
    UNION ALL SELECT 'dim_branch', 'branch_name', 100, false, branch_name FROM dim_branch
    UNION ALL SELECT 'dim_product', 'product_code', 3, true, product_code FROM dim_product
    UNION ALL SELECT 'dim_product', 'product_name', 60, false, product_name FROM dim_product
    UNION ALL SELECT 'dim_officer', 'officer_code', 6, true, officer_code FROM dim_officer
    UNION ALL
    SELECT 'dim_officer', 'officer_branch_code', 3, false, officer_branch_code FROM dim_officer
    UNION ALL SELECT 'dim_client', 'member_code', 10, true, member_code FROM client_profiles
    UNION ALL SELECT table_name, 'loan_id', 15, true, loan_id FROM fact_rows
    UNION ALL SELECT table_name, 'product_code', 3, false, product_code FROM fact_rows
) AS cells(table_name, column_name, max_width, required, content)
GROUP BY ALL
