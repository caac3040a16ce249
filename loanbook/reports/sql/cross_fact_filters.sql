-- Uses: fact_loan_snapshot, fact_disbursement, installment_rows, dim_product, client_profiles
SELECT *, principal_collected / nullif(principal_due, 0) AS repayment_rate
FROM (
    SELECT branch_code, count(*) AS active_loans, sum(outstanding) AS outstanding
    FROM fact_loan_snapshot
    JOIN dim_product USING (product_code) JOIN client_profiles USING (member_code)
    WHERE snapshot_id = 20240930 AND start_date_id // 10000 = 2024
      AND segment = 'MICRO' AND gender = 'Femme' AND class_id <= 2
    GROUP BY ALL
)
FULL JOIN (
    SELECT branch_code, count(*) AS disbursed_loans, sum(disbursed) AS disbursed_amount
    FROM fact_disbursement
    JOIN dim_product USING (product_code) JOIN client_profiles USING (member_code)
    WHERE snapshot_id = 20240930 AND segment = 'MICRO' AND gender = 'Femme'
    GROUP BY ALL
) USING (branch_code)
FULL JOIN (
    SELECT branch_code, sum(principal_due) AS principal_due,
           sum(principal_collected) AS principal_collected
    FROM installment_rows JOIN dim_product USING (product_code)
    WHERE year(due_date) = 2024 AND segment = 'MICRO'
    GROUP BY ALL
) USING (branch_code)
