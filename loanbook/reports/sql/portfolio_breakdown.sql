-- Uses: loan_star_view, loan_attribution
SELECT snapshot_id, attribute, attribute_value, count(*) AS active_loans,
       count(DISTINCT [member_code]) AS borrowers, sum(outstanding) AS outstanding,
       sum(outstanding) / nullif(any_value(portfolio), 0) AS portfolio_share,
       sum(outstanding) FILTER (dpd > 30) / nullif(sum(outstanding), 0) AS par30_ratio
FROM (
    SELECT *, sum(outstanding) OVER (PARTITION BY snapshot_id) AS portfolio,
           unnest(['segment', 'officer_role', 'officer_status', 'client_type', 'gender',
                   'join_year', 'class_label']) AS attribute,
           unnest([segment, officer_role, officer_status, client_type, gender,
                   join_year::VARCHAR, class_label]) AS attribute_value
    FROM loan_star_view JOIN loan_attribution USING (loan_id, branch_code)
)
GROUP BY 1, 2, 3
