-- Uses: slice_totals
SELECT snapshot_id, slice_type, slice_value, outstanding, officer_count,
       outstanding / officer_count AS avg_outstanding_per_officer,
       women_amount / nullif(outstanding, 0) AS women_share,
       top10_amount / nullif(outstanding, 0) AS top10_concentration
FROM slice_totals
WHERE active_loans > 0
