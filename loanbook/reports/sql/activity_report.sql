-- Uses: slice_totals
SELECT snapshot_id, slice_type, slice_value,
       outstanding, original_principal, active_loans, borrowers,
       outstanding / active_loans AS avg_outstanding_per_loan,
       outstanding_prior_year, outstanding_change,
       outstanding_change / nullif(outstanding_prior_year, 0) AS outstanding_growth
FROM slice_totals
