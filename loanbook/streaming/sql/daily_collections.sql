-- What the job holds once every payment has arrived.
-- Uses: clean_payments
SELECT paid_date, left(loan_id, 3) AS branch_code, count(*) AS payments,
       count(*) FILTER (principal_paid < 0) AS reversals,
       count(*) FILTER (posted_at::DATE > paid_date) AS late_postings,
       coalesce(sum(principal_paid), 0) AS principal_paid
FROM clean_payments
WHERE paid_date IS NOT NULL
GROUP BY 1, 2
