-- Every live loan on every day, with what it had paid by then.
-- Uses: clean_loans, clean_schedule, clean_payments
WITH every_day AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-09-30', INTERVAL 1 DAY))::DATE
        AS balance_date
), paid_so_far AS (
    SELECT loan_id AS paid_loan, paid_date,
           sum(sum(principal_paid)) OVER (PARTITION BY loan_id ORDER BY paid_date) AS paid
    FROM clean_payments WHERE paid_date IS NOT NULL
    GROUP BY loan_id, paid_date
), daily AS (
    SELECT balance_date, branch_code, count(*) AS loan_count,
           sum(coalesce(due, 0) - coalesce(paid, 0)) AS balance
    FROM clean_loans
    LEFT JOIN (SELECT loan_id, sum(principal_due) AS due FROM clean_schedule GROUP BY ALL)
        USING (loan_id)
    JOIN every_day
        ON balance_date >= start_date AND balance_date < coalesce(settled_date, DATE '9999-12-31')
    ASOF LEFT JOIN paid_so_far ON paid_loan = loan_id AND balance_date >= paid_date
    WHERE status IN ('DC', 'SD')
    GROUP BY ALL
)
SELECT balance_date, branch_code, coalesce(loan_count, 0) AS active_loans,
       coalesce(balance, 0) AS outstanding,
       avg(outstanding) OVER (PARTITION BY branch_code ORDER BY balance_date ROWS 29 PRECEDING)
           AS average_30d
FROM (
    SELECT branch_code, unnest((SELECT list(balance_date) FROM every_day)) AS balance_date
    FROM (SELECT DISTINCT branch_code FROM daily)
)
LEFT JOIN daily USING (branch_code, balance_date)
