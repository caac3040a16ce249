-- Uses: clean_loans, latest_applications, dim_officer, client_profiles
SELECT loan_id, branch_code, dim_officer.officer_code, product_code, client_profiles.member_code
FROM clean_loans
LEFT JOIN latest_applications USING (application_ref)
LEFT JOIN dim_officer ON dim_officer.officer_code = latest_applications.officer_code
LEFT JOIN client_profiles ON client_profiles.member_code = latest_applications.member_code
