-- Uses: fact_loan_snapshot, dim_officer, client_profiles
WITH compared AS (
    SELECT fact_loan_snapshot.*, 'gender' AS attribute, gender AS attribute_value
    FROM fact_loan_snapshot LEFT JOIN client_profiles USING (member_code)
    UNION ALL
    SELECT fact_loan_snapshot.*, 'officer_label', officer_label
    FROM fact_loan_snapshot JOIN dim_officer USING (officer_code)
    WHERE officer_role = 'Commercial'
), rated AS (
    SELECT *, sum(if(dpd > 30, outstanding, 0)) OVER peers / sum(outstanding) OVER peers AS rate
    FROM compared
    WHERE outstanding > 0
    WINDOW peers AS (
        PARTITION BY snapshot_id, attribute, branch_code, product_code, start_date_id // 10000)
)
SELECT snapshot_id, attribute, attribute_value, count(*) AS active_loans,
       sum(rated.outstanding) AS outstanding,
       sum(if(dpd > 30, rated.outstanding, 0)) AS par30_amount,
       sum(rated.outstanding * rate) AS expected_par30_amount,
       par30_amount / nullif(expected_par30_amount, 0) AS relative_risk
FROM rated
GROUP BY 1, 2, 3
