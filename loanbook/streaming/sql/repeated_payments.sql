-- What the job holds once every payment has arrived.
-- Uses: clean_payments
SELECT *, count(*) AS copies, (principal_paid * (copies - 1))::DECIMAL(38, 4) AS excess_amount
FROM clean_payments
WHERE loan_id IS NOT NULL AND posted_at IS NOT NULL
GROUP BY loan_id, due_date, paid_date, principal_paid, posted_at
HAVING copies > 1
