-- Uses: loan_standings
SELECT snapshot_id, branch_code, count(*) AS active_loans, sum(outstanding) AS outstanding,
       sum(outstanding) FILTER (dpd > 30) / nullif(sum(outstanding), 0) AS par30_ratio,
       sum(outstanding) FILTER (dpd > 90) / nullif(sum(outstanding), 0) AS par90_ratio,
       sum(outstanding) FILTER (dpd > 120) / nullif(sum(outstanding), 0) AS par120_ratio
FROM loan_standings
WHERE month(as_of) = 9 AND status != 'PE'
GROUP BY 1, 2
