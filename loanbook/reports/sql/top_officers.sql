-- Uses: fact_loan_snapshot, dim_officer
SELECT snapshot_id, scope,
       row_number() OVER (PARTITION BY snapshot_id, scope
                          ORDER BY sum(outstanding) DESC, officer_code)::INT AS place,
       officer_label, officer_role, count(*) AS active_loans, sum(outstanding) AS outstanding,
       sum(outstanding) FILTER (dpd > 30) / nullif(sum(outstanding), 0) AS par30_ratio
FROM (
    SELECT *, unnest(if(officer_role = 'Commercial', ['all', 'commercial'], ['all'])) AS scope
    FROM fact_loan_snapshot JOIN dim_officer USING (officer_code)
)
GROUP BY snapshot_id, scope, officer_code, officer_label, officer_role
QUALIFY place <= 10
