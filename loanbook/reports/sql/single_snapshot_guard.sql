-- Uses: fact_rows
SELECT context, branch_code, snapshots_selected,
       sum(amount) FILTER (shown AND table_name = 'fact_loan_snapshot') AS outstanding,
       nullif(count(*) FILTER (shown AND table_name = 'fact_loan_snapshot'), 0) AS active_loans,
       sum(amount) FILTER (shown AND table_name = 'fact_disbursement') AS disbursed_amount,
       sum(amount) FILTER (table_name = 'fact_installment') AS principal_due
FROM (
    SELECT *, unnest(['any', 'from_2023', 'only_2024', 'only_2021']) AS context,
           unnest([3, 2, 1, 0]) AS snapshots_selected,
           unnest([false, false, date_id = 20240930, false]) AS shown
    FROM fact_rows
)
GROUP BY ALL
