-- What collections_forecast returns besides its forecast.
-- Uses: installment_rows, live_loans
SELECT branch_code, strftime(due_date, '%Y-%m') AS year_month, count(*) AS installments,
       coalesce(sum(principal_due), 0) AS principal_due,
       sum(principal_collected) AS principal_collected
FROM installment_rows JOIN live_loans USING (loan_id, branch_code)
WHERE snapshot_id = 20240630 AND due_date > as_of
GROUP BY 1, 2
