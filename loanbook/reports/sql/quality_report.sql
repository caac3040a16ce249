-- Uses: slice_totals
SELECT snapshot_id, slice_type, slice_value, outstanding, par30_amount, par90_amount, par120_amount,
       par30_amount / nullif(outstanding, 0) AS par30_ratio,
       par90_amount / nullif(outstanding, 0) AS par90_ratio,
       par120_amount / nullif(outstanding, 0) AS par120_ratio,
       healthy_amount,
       healthy_amount / nullif(outstanding, 0) AS healthy_ratio,
       par30_ratio_prior_year
FROM slice_totals
