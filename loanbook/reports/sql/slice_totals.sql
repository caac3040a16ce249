-- The sums and counts behind the report pages, for slices with loans now or a year earlier.
-- Uses: sliced_loans
WITH totals AS (
    SELECT snapshot_id, slice_type, slice_value,
           sum(outstanding) AS outstanding, sum(principal) AS original_principal,
           count(*) AS active_loans,
           count(DISTINCT [member_code]) AS borrowers,
           count(DISTINCT [officer_code]) AS officer_count,
           sum(outstanding) FILTER (dpd > 30) AS par30_amount,
           sum(outstanding) FILTER (dpd > 90) AS par90_amount,
           sum(outstanding) FILTER (dpd > 120) AS par120_amount,
           sum(outstanding) FILTER (gender = 'Femme') AS women_amount,
           sum(outstanding) FILTER (loan_rank <= 10) AS top10_amount
    FROM sliced_loans
    GROUP BY ALL
)
SELECT coalesce(present.snapshot_id, earlier.snapshot_id + 10000) AS snapshot_id,
       coalesce(present.slice_type, earlier.slice_type) AS slice_type,
       coalesce(present.slice_value, earlier.slice_value) AS slice_value,
       present.* EXCLUDE (snapshot_id, slice_type, slice_value),
       present.outstanding - coalesce(present.par30_amount, 0) AS healthy_amount,
       earlier.outstanding AS outstanding_prior_year,
       coalesce(present.outstanding, 0) - coalesce(earlier.outstanding, 0) AS outstanding_change,
       earlier.par30_amount / nullif(earlier.outstanding, 0) AS par30_ratio_prior_year
FROM totals AS present
FULL JOIN (SELECT * FROM totals WHERE snapshot_id < 20240930) AS earlier
    ON earlier.snapshot_id + 10000 = present.snapshot_id
   AND earlier.slice_type = present.slice_type
   AND earlier.slice_value IS NOT DISTINCT FROM present.slice_value
