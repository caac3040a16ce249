-- Uses: loan_years, fact_loan_snapshot
SELECT snapshot_id, branch_code, sum(exposed) AS exposure,
       sum(new_provision)::DECIMAL(38, 4) AS provision,
       provision / nullif(exposure, 0) AS provision_rate,
       if(snapshot_id = 20220930, NULL, provision - sum(old_provision)) AS charge
FROM (
    SELECT snapshot_id, branch_code, [0.01, 0.05, 0.25, 0.50, 1.00] AS rates,
           greatest(new_balance, 0) AS exposed,
           coalesce(round(exposed * rates[new_class]), 0) AS new_provision,
           coalesce(round(greatest(old_balance, 0) * rates[old_class]), 0) AS old_provision
    FROM (
        SELECT * FROM loan_years
        UNION ALL BY NAME
        SELECT snapshot_id, branch_code, class_id AS new_class, outstanding AS new_balance
        FROM fact_loan_snapshot WHERE snapshot_id = 20220930
    )
)
GROUP BY 1, 2
