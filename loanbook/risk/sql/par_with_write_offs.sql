-- Uses: loan_standings
SELECT snapshot_id, branch_code,
       sum(if(status != 'PE', outstanding, 0)) AS outstanding,
       sum(if(status != 'PE' AND dpd > 30, outstanding, 0)) AS par30_amount,
       count(*) FILTER (status = 'PE') AS written_off_loans,
       sum(if(status = 'PE', outstanding, 0)) AS written_off_outstanding,
       sum(if(status = 'PE' AND dpd > 30, outstanding, 0)) AS written_off_par30,
       par30_amount / nullif(sum(if(status != 'PE', outstanding, 0)), 0) AS par30_ratio,
       sum(if(dpd > 30, outstanding, 0)) / nullif(sum(outstanding), 0) AS par30_ratio_adjusted
FROM loan_standings
WHERE month(as_of) = 9
GROUP BY 1, 2
