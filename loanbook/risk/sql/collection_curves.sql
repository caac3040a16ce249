-- Uses: installment_rows, clean_payments
SELECT strftime(due_date, '%Y-%m') AS year_month, horizon_days,
       coalesce(sum(due), 0) AS principal_due, coalesce(sum(collected), 0) AS principal_collected,
       principal_collected / nullif(principal_due, 0) AS collected_share
FROM (
    SELECT loan_id, due_date, horizon_days, principal_due AS due,
           sum(principal_paid) FILTER (paid_date <= due_date + horizon_days) AS collected
    FROM (SELECT *, unnest([0, 30, 90, 120, 365]) AS horizon_days FROM installment_rows)
    LEFT JOIN clean_payments USING (loan_id, due_date)
    WHERE last_day(due_date) + horizon_days <= DATE '2024-09-30'
    GROUP BY ALL
)
GROUP BY 1, 2
