-- Uses: fact_loan_snapshot, dim_officer
SELECT snapshot_id, branch_code,
       row_number() OVER (PARTITION BY snapshot_id, branch_code
                          ORDER BY outstanding DESC, officer_code)::INT AS place,
       officer_label, active_loans, outstanding, late / nullif(outstanding, 0) AS par30_ratio,
       sum(late) OVER peers / nullif(sum(outstanding) OVER peers, 0) AS peer_par30_ratio
FROM (
    SELECT snapshot_id, branch_code, officer_code, officer_label, count(*) AS active_loans,
           sum(outstanding) AS outstanding, sum(outstanding) FILTER (dpd > 30) AS late
    FROM fact_loan_snapshot JOIN dim_officer USING (officer_code)
    WHERE officer_role = 'Commercial'
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY snapshot_id, branch_code
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY place <= 5
