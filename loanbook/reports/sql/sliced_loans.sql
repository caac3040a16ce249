-- Each row of the loan snapshot under its three slices, with its rank by size there.
-- Uses: fact_loan_snapshot, client_profiles
SELECT *,
       rank() OVER (PARTITION BY snapshot_id, slice_type, slice_value
                    ORDER BY outstanding DESC)::INT AS loan_rank
FROM (
    SELECT *, unnest(['all', 'branch', 'product']) AS slice_type,
           unnest(['all', branch_code, product_code]) AS slice_value
    FROM fact_loan_snapshot LEFT JOIN client_profiles USING (member_code)
)
