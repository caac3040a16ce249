SELECT upper(rtrim(loan_id, ' ')) AS loan_id, due_date, principal_due
FROM loan_schedule
