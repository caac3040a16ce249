WITH cells AS (
    SELECT 'branches' AS table_name, unnest(['branch_code']) AS column_name,
           unnest([branch_code]) AS arrived
    FROM branches
    UNION ALL
    SELECT 'products', unnest(['product_code', 'product_name']),
           unnest([product_code, product_name])
    FROM products
    UNION ALL
    SELECT 'officers', unnest(['officer_code', 'branch_code', 'departure_date']),
           unnest([officer_code, branch_code, departure_date::VARCHAR])
    FROM officers
    UNION ALL
    SELECT 'members', unnest(['member_code', 'join_date']),
           unnest([member_code, join_date::DATE::VARCHAR])
    FROM members
    UNION ALL
    SELECT 'individuals', unnest(['member_code', 'sex']), unnest([member_code, sex])
    FROM individuals
    UNION ALL SELECT 'companies', 'member_code', member_code FROM companies
    UNION ALL SELECT 'member_groups', 'member_code', member_code FROM member_groups
    UNION ALL
    SELECT 'loans',
           unnest(['loan_id', 'application_ref', 'start_date', 'settled_date',
                   'principal', 'status']),
           unnest([loan_id, application_ref, start_date::VARCHAR, settled_date::VARCHAR,
                   principal::VARCHAR, status])
    FROM loans
    UNION ALL
    SELECT 'applications',
           unnest(['application_ref', 'officer_code', 'product_code', 'member_code',
                   'validated_at']),
           unnest([application_ref, officer_code, product_code, member_code, validated_at::VARCHAR])
    FROM applications
    UNION ALL
    SELECT 'loan_schedule', unnest(['loan_id', 'due_date', 'principal_due']),
           unnest([loan_id, due_date::VARCHAR, principal_due::VARCHAR])
    FROM loan_schedule
    UNION ALL
    SELECT 'repayments',
           unnest(['loan_id', 'due_date', 'paid_date', 'principal_paid', 'posted_at']),
           unnest([loan_id, due_date::VARCHAR, paid_date::VARCHAR, principal_paid::VARCHAR,
                   posted_at::VARCHAR])
    FROM repayments
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(arrived) AS null_count,
       count(DISTINCT cleaned) AS distinct_count,
       count(*) FILTER (cleaned != arrived) AS cleaned_count
FROM (
    SELECT *, if(regexp_matches(column_name, '(_code|_id|_ref|status|sex)$'),
                 upper(rtrim(arrived, ' ')), arrived) AS cleaned
    FROM cells
)
GROUP BY ALL
