-- Uses: clean_applications, clean_schedule, clean_payments
WITH keyed(table_name, natural_key, rest) AS (
    SELECT 'individuals', upper(rtrim(member_code, ' ')), [upper(rtrim(sex, ' '))] FROM individuals
    UNION ALL SELECT 'companies', upper(rtrim(member_code, ' ')), [] FROM companies
    UNION ALL SELECT 'member_groups', upper(rtrim(member_code, ' ')), [] FROM member_groups
    UNION ALL
    SELECT 'applications', application_ref,
           [officer_code, product_code, member_code, validated_at::VARCHAR]
    FROM clean_applications
    UNION ALL
    SELECT 'loan_schedule', loan_id || due_date, [principal_due::VARCHAR] FROM clean_schedule
    UNION ALL
    SELECT 'repayments', loan_id || due_date,
           [paid_date::VARCHAR, principal_paid::VARCHAR, posted_at::VARCHAR]
    FROM clean_payments
)
SELECT table_name, sum(copies)::BIGINT AS row_count,
       sum(if(natural_key IS NULL, copies, 0))::BIGINT AS null_key_rows,
       count(natural_key) AS distinct_keys,
       count(natural_key) FILTER (copies > 1) AS repeated_keys,
       count(natural_key) FILTER (variants > 1) AS conflicting_keys,
       sum(if(natural_key IS NULL, 0, copies - variants))::BIGINT AS surplus_rows,
       max(if(natural_key IS NULL, 0, copies)) AS largest_key_rows
FROM (
    SELECT table_name, natural_key, count(*) AS copies, count(DISTINCT rest) AS variants
    FROM keyed
    GROUP BY ALL
)
GROUP BY ALL
