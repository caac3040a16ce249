SELECT upper(rtrim(loan_id, ' ')) AS loan_id, due_date, paid_date, principal_paid, posted_at
FROM repayments
