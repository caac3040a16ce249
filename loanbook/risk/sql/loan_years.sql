-- Each loan at both ends of the two years between the snapshots.
-- Uses: fact_loan_snapshot
SELECT *
FROM (
    SELECT snapshot_id + 10000 AS snapshot_id, loan_id, branch_code,
           class_id AS old_class, outstanding AS old_balance
    FROM fact_loan_snapshot WHERE snapshot_id < 20240930
)
FULL JOIN (
    SELECT snapshot_id, loan_id, branch_code, class_id AS new_class, outstanding AS new_balance
    FROM fact_loan_snapshot WHERE snapshot_id > 20220930
) USING (snapshot_id, loan_id, branch_code)
