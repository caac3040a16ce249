-- Uses: installment_standings
SELECT snapshot_id, loan_id, due_date, due::DECIMAL(19, 4) AS principal_due,
       paid::DECIMAL(19, 4) AS principal_paid, (due - paid)::DECIMAL(19, 4) AS balance,
       (as_of - due_date)::INT AS days_late,
       row_number() OVER (PARTITION BY snapshot_id, loan_id ORDER BY due_date) = 1 AS is_oldest
FROM installment_standings
WHERE month(as_of) = 9 AND status != 'PE' AND due_date <= as_of AND due - paid > 1
