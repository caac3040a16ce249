-- Uses: loan_transfers, clean_payments
WITH holdings AS (
    SELECT *, lead(transferred_at::DATE, 1, DATE '2024-09-30')
                  OVER (PARTITION BY loan_id ORDER BY transferred_at) AS last_day
    FROM loan_transfers
), bad_loans AS (
    SELECT *, (SELECT coalesce(sum(principal_paid), 0)
               FROM clean_payments AS payment
               WHERE payment.loan_id = holdings.loan_id
                 AND paid_date > transferred_at::DATE AND paid_date <= last_day) AS recovered
    FROM holdings
    WHERE dpd > 30 AND outstanding > 0
)
SELECT year(transferred_at)::INT AS year, to_officer AS officer_label, to_role AS officer_role,
       count(*) AS cases, sum(outstanding) AS inherited_amount, sum(recovered) AS recovered_amount,
       recovered_amount / inherited_amount AS recovery_rate,
       count(*) FILTER (outstanding - recovered <= 1) AS cleared_cases
FROM bad_loans
GROUP BY 1, 2, 3
