-- Uses: fact_rows, dim_branch, dim_product, dim_officer, client_profiles
SELECT table_name, parent_name, count(*) AS row_count,
       count(*) FILTER (link IS NULL) AS null_keys,
       count(link) FILTER (NOT found) AS violations,
       count(DISTINCT link) FILTER (NOT found) AS missing_keys
FROM (
    SELECT 'dim_officer' AS table_name, 'dim_branch' AS parent_name, officer_branch_code AS link,
           officer_branch_code IN (SELECT branch_code FROM dim_branch) AS found
    FROM dim_officer
    UNION ALL
    SELECT table_name, 'dim_calendar', calendar_id::VARCHAR,
           calendar_id BETWEEN 20150101 AND 20251231
    FROM fact_rows
    UNION ALL
    SELECT table_name, 'dim_branch', branch_code,
           branch_code IN (SELECT branch_code FROM dim_branch)
    FROM fact_rows
    UNION ALL
    SELECT table_name, 'dim_officer', officer_code,
           officer_code IN (SELECT officer_code FROM dim_officer)
    FROM fact_rows
    UNION ALL
    SELECT table_name, 'dim_product', product_code,
           product_code IN (SELECT product_code FROM dim_product)
    FROM fact_rows
    UNION ALL
    SELECT table_name, 'dim_snapshot', date_id::VARCHAR, date_id IN (20220930, 20230930, 20240930)
    FROM fact_rows WHERE table_name != 'fact_installment'
    UNION ALL
    SELECT table_name, 'dim_client', member_code,
           member_code IN (SELECT member_code FROM client_profiles)
    FROM fact_rows WHERE table_name != 'fact_installment'
    UNION ALL
    SELECT table_name, 'dim_arrears_class', class_id::VARCHAR, class_id BETWEEN 1 AND 5
    FROM fact_rows WHERE table_name = 'fact_loan_snapshot'
)
GROUP BY ALL
