-- Uses: fact_loan_snapshot, fact_disbursement, installment_rows, dim_officer
SELECT coalesce(snapshot_id, due_date_id) // 10000 AS year, officer_label, officer_role,
       nullif(count(class_id), 0) AS active_loans, sum(outstanding) AS outstanding,
       sum(outstanding) FILTER (dpd > 30) / nullif(sum(outstanding), 0) AS par30_ratio,
       nullif(count(final_status), 0) AS disbursed_loans, sum(disbursed) AS disbursed_amount,
       sum(principal_collected) / nullif(sum(principal_due), 0) AS repayment_rate_ytd
FROM (
    SELECT * FROM fact_loan_snapshot
    UNION ALL BY NAME SELECT * FROM fact_disbursement
    UNION ALL BY NAME
    SELECT * FROM installment_rows WHERE year(due_date) >= 2022 AND month(due_date) <= 9
)
LEFT JOIN dim_officer USING (officer_code)
GROUP BY 1, 2, 3
