-- Uses: fact_loan_snapshot
SELECT snapshot_id, branch_code, class_id AS class_order,
       ['A jour', '1-30 j', '31-90 j', '91-120 j', '>120 j'][class_id] AS class_label,
       min(dpd) > 30 AS is_par30, min(dpd) > 90 AS is_par90, min(dpd) > 120 AS is_par120,
       count(*) AS active_loans, sum(outstanding) AS outstanding,
       sum(outstanding)
           / nullif(sum(sum(outstanding)) OVER (PARTITION BY snapshot_id, branch_code), 0) AS share
FROM fact_loan_snapshot
GROUP BY snapshot_id, branch_code, class_id
