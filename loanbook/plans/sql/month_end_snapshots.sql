-- Uses: loan_standings
SELECT snapshot_id, loan_id, branch_code, outstanding, dpd, class_id
FROM loan_standings
WHERE status != 'PE'
