-- Uses: fact_disbursement, clean_schedule, clean_payments
WITH first_installments AS (
    SELECT loan_id, due_date, sum(principal_due) AS due
    FROM clean_schedule
    WHERE due_date IS NOT NULL
    GROUP BY loan_id, due_date
    HAVING due > 0
    QUALIFY due_date = min(due_date) OVER (PARTITION BY loan_id)
), observed AS (
    SELECT loan_id,
           due - coalesce(sum(principal_paid) FILTER (paid_date <= due_date + 30), 0) > 1 AS missed
    FROM first_installments LEFT JOIN clean_payments USING (loan_id, due_date)
    WHERE due_date + 30 <= DATE '2024-09-30'
    GROUP BY loan_id, due
)
SELECT snapshot_id, branch_code, count(*) AS observed_loans,
       count(*) FILTER (missed) AS defaulted_loans,
       coalesce(sum(disbursed) FILTER (missed), 0) AS defaulted_amount,
       defaulted_loans / observed_loans AS default_rate
FROM fact_disbursement JOIN observed USING (loan_id)
GROUP BY 1, 2
