-- Per month-end, live loan and due date: what is scheduled, what had been paid, and how much of
-- that had also been keyed in.
-- Uses: live_loans, clean_schedule, clean_payments
SELECT as_of, snapshot_id, status, loan_id, due_date,
       sum(due) AS due, sum(paid) AS paid, sum(paid_first) AS paid_first
FROM (
    SELECT live_loans.*, due_date, principal_due AS due, 0 AS paid, 0 AS paid_first
    FROM live_loans LEFT JOIN clean_schedule USING (loan_id)
    UNION ALL
    SELECT live_loans.*, due_date, NULL, principal_paid,
           if(posted_at::DATE > as_of, 0, principal_paid)
    FROM live_loans JOIN clean_payments USING (loan_id)
    WHERE paid_date <= as_of AND principal_paid IS NOT NULL
)
GROUP BY ALL
