-- Uses: clean_loans, clean_schedule, clean_payments
WITH totals AS (
    SELECT *, coalesce(due, 0) AS scheduled, coalesce(received, 0) AS paid,
           status IN ('DC', 'SD', 'PE') AS lent
    FROM clean_loans
    LEFT JOIN (
        SELECT loan_id, sum(principal_due) AS due, count(*) AS due_rows
        FROM clean_schedule GROUP BY 1
    ) USING (loan_id)
    LEFT JOIN (
        SELECT loan_id, sum(principal_paid) AS received, count(*) AS paid_rows
        FROM clean_payments GROUP BY 1
    ) USING (loan_id)
)
SELECT *
FROM (
    SELECT loan_id,
           unnest([
               if(lent AND start_date IS NULL, 'no_start_date', NULL),
               if(lent AND due_rows IS NULL, 'no_schedule', NULL),
               if(lent AND due_rows > 0 AND abs(scheduled - principal) > 1,
                  'schedule_differs', NULL),
               if(lent AND paid > scheduled + 1, 'overpaid', NULL),
               if(lent AND settled_date < start_date, 'settled_before_start', NULL),
               if(status = 'SD' AND settled_date IS NULL, 'settled_without_date', NULL),
               if(status = 'SD' AND scheduled > paid + 1, 'settled_with_balance', NULL),
               if(status = 'DC' AND settled_date IS NOT NULL, 'open_with_settled_date', NULL),
               if(status = 'ND' AND paid_rows > 0, 'paid_but_undisbursed', NULL)
           ]) AS anomaly,
           scheduled, paid
    FROM totals
)
WHERE anomaly IS NOT NULL
