-- What borrower_segments returns besides the segment.
-- Uses: loan_standings, loan_attribution
SELECT member_code, sum(outstanding) AS outstanding, max(dpd) AS worst_dpd,
       max(as_of - start_date)::INT AS oldest_loan_days
FROM loan_standings JOIN loan_attribution USING (loan_id)
WHERE snapshot_id = 20240930 AND status != 'PE' AND member_code IS NOT NULL
GROUP BY 1
