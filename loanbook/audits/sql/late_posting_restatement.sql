-- Uses: loan_standings
SELECT snapshot_id, branch_code,
       sum(outstanding) AS outstanding, sum(outstanding_first) AS outstanding_first,
       sum(if(dpd > 30, outstanding, 0)) AS par30_amount,
       sum(if(dpd_first > 30, outstanding_first, 0)) AS par30_amount_first,
       count(*) FILTER (outstanding != outstanding_first OR dpd != dpd_first) AS restated_loans,
       count(*) FILTER ([dpd > days FOR days IN [0, 30, 90, 120]]
                        != [dpd_first > days FOR days IN [0, 30, 90, 120]]) AS reclassified_loans
FROM loan_standings
WHERE month(as_of) = 9 AND status != 'PE'
GROUP BY 1, 2
