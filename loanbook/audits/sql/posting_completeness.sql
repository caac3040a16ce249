-- Uses: clean_loans, clean_schedule, clean_payments
WITH lent AS (SELECT loan_id FROM clean_loans WHERE status IN ('DC', 'SD', 'PE')),
monthly AS (
    SELECT strftime(booked, '%Y-%m') AS year_month,
           sum(due) AS principal_due, sum(paid) AS principal_paid
    FROM (
        SELECT due_date, principal_due, 0 FROM clean_schedule JOIN lent USING (loan_id)
        UNION ALL SELECT paid_date, 0, principal_paid FROM clean_payments JOIN lent USING (loan_id)
        UNION ALL
        SELECT unnest(range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE, 0, 0
    ) AS entries(booked, due, paid)
    WHERE year(booked) BETWEEN 2020 AND 2024
    GROUP BY ALL
)
SELECT *, principal_paid / nullif(principal_due, 0) AS coverage,
       sum(principal_paid) OVER earlier / nullif(sum(principal_due) OVER earlier, 0) AS baseline,
       coalesce(coverage < 0.8 * baseline, false) AS looks_incomplete
FROM monthly
WINDOW earlier AS (ORDER BY year_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY year_month >= '2021-01'
