-- What the job holds once every payment has arrived.
-- Uses: fact_loan_snapshot, clean_payments
SELECT loan_id, outstanding, dpd, class_id,
       max(paid_date) FILTER (principal_paid > 0 AND paid_date <= DATE '2024-09-30')
           AS last_paid_date
FROM fact_loan_snapshot LEFT JOIN clean_payments USING (loan_id)
WHERE snapshot_id = 20240930
GROUP BY ALL
