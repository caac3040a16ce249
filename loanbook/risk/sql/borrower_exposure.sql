-- Uses: fact_loan_snapshot
SELECT snapshot_id, member_code, count(*) AS active_loans,
       count(DISTINCT branch_code) AS branch_count, sum(outstanding) AS outstanding,
       max(dpd) AS worst_dpd, sum(if(dpd > 30, outstanding, 0)) AS par30_amount,
       if(worst_dpd > 30, sum(outstanding) - par30_amount, 0) AS tainted_amount,
       first(loan_id ORDER BY outstanding DESC, loan_id) AS largest_loan_id
FROM fact_loan_snapshot
WHERE member_code IS NOT NULL
GROUP BY 1, 2
