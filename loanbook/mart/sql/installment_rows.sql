-- The installment fact without its ids, whose order is open, and with each due date.
-- Uses: clean_loans, clean_schedule, clean_payments, loan_attribution
SELECT loan_id, strftime(due_date, '%Y%m%d')::INT AS due_date_id, branch_code, officer_code,
       product_code, principal_due,
       (SELECT coalesce(sum(principal_paid), 0)::DECIMAL(19, 4)
        FROM clean_payments AS payment
        WHERE payment.loan_id = installment.loan_id AND payment.due_date = installment.due_date
          AND paid_date <= DATE '2024-09-30') AS principal_collected,
       due_date
FROM (
    SELECT loan_id, due_date, sum(principal_due)::DECIMAL(19, 4) AS principal_due
    FROM clean_schedule
    GROUP BY ALL
) AS installment
JOIN clean_loans USING (loan_id)
JOIN loan_attribution USING (loan_id, branch_code)
WHERE status IN ('DC', 'SD', 'PE') AND due_date BETWEEN DATE '2021-01-01' AND DATE '2024-09-30'
