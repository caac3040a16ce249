-- Uses: clean_loans, clean_schedule
SELECT year(settled_date)::INT AS settled_year, branch_code, count(*) AS settled_loans,
       count(*) FILTER (days_early > 30) AS early_loans,
       count(*) FILTER (days_early < -30) AS late_loans,
       coalesce(sum(principal) FILTER (days_early > 30), 0) AS early_principal,
       avg(days_early) FILTER (days_early > 30) AS avg_days_early,
       early_loans / settled_loans AS early_rate
FROM (
    SELECT clean_loans.*, max(due_date - settled_date) AS days_early
    FROM clean_loans JOIN clean_schedule USING (loan_id)
    WHERE status = 'SD' AND settled_date <= DATE '2024-09-30' AND due_date IS NOT NULL
      AND (start_date IS NULL OR start_date <= settled_date)
    GROUP BY ALL
)
GROUP BY 1, 2
