-- Uses: clean_loans
WITH held(table_name, parent_name, code) AS (
    SELECT 'loan_schedule', 'loans', loan_id FROM loan_schedule
    UNION ALL SELECT 'repayments', 'loans', loan_id FROM repayments
    UNION ALL SELECT 'loans', 'applications', application_ref FROM loans
    UNION ALL SELECT 'applications', 'officers', officer_code FROM applications
    UNION ALL SELECT 'applications', 'products', product_code FROM applications
    UNION ALL SELECT 'applications', 'members', member_code FROM applications
    UNION ALL SELECT 'individuals', 'members', member_code FROM individuals
    UNION ALL SELECT 'companies', 'members', member_code FROM companies
    UNION ALL SELECT 'member_groups', 'members', member_code FROM member_groups
    UNION ALL SELECT 'officers', 'branches', branch_code FROM officers
    UNION ALL SELECT 'loans', 'branches', branch_code FROM clean_loans
), known(parent_name, code) AS (
    SELECT 'loans', loan_id FROM loans
    UNION ALL SELECT 'applications', application_ref FROM applications
    UNION ALL SELECT 'officers', officer_code FROM officers
    UNION ALL SELECT 'products', product_code FROM products
    UNION ALL SELECT 'members', member_code FROM members
    UNION ALL SELECT 'branches', branch_code FROM branches
)
SELECT table_name, parent_name, upper(rtrim(code, ' ')) AS missing_key, count(*) AS row_count
FROM held
ANTI JOIN known ON known.parent_name = held.parent_name
    AND upper(rtrim(known.code, ' ')) = upper(rtrim(held.code, ' '))
WHERE code IS NOT NULL
GROUP BY ALL
