-- Uses: fact_loan_snapshot, dim_branch, dim_product, dim_officer, client_profiles
SELECT snapshot_id, loan_id,
       'Au 30/09/' || (snapshot_id // 10000) AS snapshot_label,
       if(start_date_id BETWEEN 20150101 AND 20251231,
          printf('%d-%02d', start_date_id // 10000, start_date_id // 100 % 100),
          NULL) AS start_year_month,
       branch_code, branch_name, product_name, segment,
       officer_label, officer_role, officer_status, officer_branch_code,
       client_type, gender, join_year,
       ['A jour', '1-30 j', '31-90 j', '91-120 j', '>120 j'][class_id] AS class_label,
       outstanding, dpd
FROM fact_loan_snapshot
LEFT JOIN dim_branch USING (branch_code)
LEFT JOIN dim_product USING (product_code)
LEFT JOIN dim_officer USING (officer_code)
LEFT JOIN client_profiles USING (member_code)
