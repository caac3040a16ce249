SELECT table_name, year(happened)::INT AS year, count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT 'loans', start_date, principal FROM loans
    UNION ALL SELECT 'applications', validated_at::DATE, NULL FROM applications
    UNION ALL SELECT 'loan_schedule', due_date, principal_due FROM loan_schedule
    UNION ALL SELECT 'repayments', paid_date, principal_paid FROM repayments
    UNION ALL SELECT 'branches', NULL, NULL FROM branches
    UNION ALL SELECT 'products', NULL, NULL FROM products
    UNION ALL SELECT 'officers', NULL, NULL FROM officers
    UNION ALL SELECT 'members', NULL, NULL FROM members
    UNION ALL SELECT 'individuals', NULL, NULL FROM individuals
    UNION ALL SELECT 'companies', NULL, NULL FROM companies
    UNION ALL SELECT 'member_groups', NULL, NULL FROM member_groups
) AS landed(table_name, happened, amount)
GROUP BY 1, 2
