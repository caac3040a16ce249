-- Uses: loan_years
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY snapshot_id, from_class) AS roll_rate
FROM (
    SELECT snapshot_id, coalesce(old_class, 0) AS from_class, coalesce(new_class, 0) AS to_class,
           count(*) AS loan_count,
           sum(coalesce(old_balance, 0)) AS opening_outstanding,
           sum(coalesce(new_balance, 0)) AS closing_outstanding
    FROM loan_years
    GROUP BY ALL
)
