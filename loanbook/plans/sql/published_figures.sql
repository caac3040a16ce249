-- The figures of the pack, without their descriptions.
-- Uses: screened_facts, dim_branch, client_profiles
WITH cells AS (
    SELECT date_id AS snapshot_id, branch_name, if(has_client, gender, NULL) AS gender,
           count(*) AS active_loans,
           count(DISTINCT [if(has_client, member_code, NULL)]) AS borrowers,
           sum(amount) AS outstanding,
           sum(amount) FILTER (class_id >= 3) / nullif(sum(amount), 0) AS par30_ratio,
           sum(amount) FILTER (class_id >= 4) / nullif(sum(amount), 0) AS par90_ratio,
           sum(amount) FILTER (class_id >= 5) / nullif(sum(amount), 0) AS par120_ratio
    FROM screened_facts
    JOIN dim_branch USING (branch_code)
    LEFT JOIN client_profiles USING (member_code)
    WHERE table_name = 'fact_loan_snapshot' AND reason IS NULL
    GROUP BY 1, 2, 3
), judged AS (
    SELECT *,
           CASE WHEN borrowers < 5 THEN 'too_few'
                WHEN count(*) FILTER (borrowers < 5) OVER (PARTITION BY snapshot_id, branch_name) = 1
                 AND row_number() OVER (PARTITION BY snapshot_id, branch_name, borrowers < 5
                                        ORDER BY borrowers, gender NULLS LAST) = 1 THEN 'masking'
                ELSE 'published' END AS status
    FROM cells
)
SELECT snapshot_id, branch_name, gender,
       unnest(['active_loans', 'borrowers', 'outstanding', 'par30_ratio', 'par90_ratio',
               'par120_ratio']) AS measure,
       status,
       unnest(if(status = 'published',
                 [active_loans, borrowers, outstanding, par30_ratio, par90_ratio, par120_ratio],
                 NULL)::DOUBLE[]) AS value
FROM judged
