-- Balance and lateness of every live loan at every month-end, as they stand and as first known.
-- Uses: live_loans, installment_standings
SELECT *,
       1 + (dpd > 0)::INT + (dpd > 30)::INT + (dpd > 90)::INT + (dpd > 120)::INT AS class_id
FROM live_loans
JOIN (
    SELECT as_of, loan_id,
           (coalesce(sum(due), 0) - sum(paid))::DECIMAL(19, 4) AS outstanding,
           (coalesce(sum(due), 0) - sum(paid_first))::DECIMAL(19, 4) AS outstanding_first,
           max(if(due - paid > 1 AND due_date <= as_of, as_of - due_date, 0))::INT AS dpd,
           max(if(due - paid_first > 1 AND due_date <= as_of, as_of - due_date, 0))::INT
               AS dpd_first
    FROM installment_standings
    GROUP BY ALL
) USING (as_of, loan_id)
