-- Uses: sliced_loans
SELECT snapshot_id, slice_type, slice_value, loan_id, loan_rank, outstanding, dpd,
       outstanding
           / nullif(sum(outstanding) OVER (PARTITION BY snapshot_id, slice_type, slice_value), 0)
           AS share
FROM sliced_loans
QUALIFY loan_rank <= 10
