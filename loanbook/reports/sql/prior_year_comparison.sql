-- Uses: fact_loan_snapshot, dim_officer
SELECT branch_code, product_code, present AS outstanding, earlier AS outstanding_prior_year,
       coalesce(present, 0) - coalesce(earlier, 0) AS outstanding_change,
       outstanding_change / nullif(earlier, 0) AS outstanding_growth,
       present_late / nullif(present, 0) AS par30_ratio,
       earlier_late / nullif(earlier, 0) AS par30_ratio_prior_year,
       rank() OVER (ORDER BY outstanding_change DESC)::INT AS change_rank
FROM (
    SELECT branch_code, product_code,
           sum(outstanding) FILTER (snapshot_id = 20240930) AS present,
           sum(outstanding) FILTER (snapshot_id = 20230930) AS earlier,
           sum(outstanding) FILTER (snapshot_id = 20240930 AND dpd > 30) AS present_late,
           sum(outstanding) FILTER (snapshot_id = 20230930 AND dpd > 30) AS earlier_late
    FROM fact_loan_snapshot JOIN dim_officer USING (officer_code)
    WHERE officer_role = 'Commercial' AND snapshot_id >= 20230930
    GROUP BY ALL
)
