-- The rows of all three facts in one layout.
-- Uses: fact_loan_snapshot, installment_rows, fact_disbursement
SELECT 'fact_loan_snapshot' AS table_name, loan_id, snapshot_id AS date_id,
       start_date_id AS calendar_id, branch_code, officer_code, product_code, member_code, class_id,
       outstanding AS amount
FROM fact_loan_snapshot
UNION ALL
SELECT 'fact_installment', loan_id, due_date_id, due_date_id, branch_code, officer_code,
       product_code, NULL, NULL, principal_due
FROM installment_rows
UNION ALL
SELECT 'fact_disbursement', loan_id, snapshot_id, start_date_id, branch_code, officer_code,
       product_code, member_code, NULL, disbursed
FROM fact_disbursement
