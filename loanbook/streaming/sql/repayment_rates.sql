-- What the job holds once every payment has arrived.
-- Uses: installment_rows
SELECT branch_code, strftime(due_date, '%Y-%m') AS year_month, count(*) AS installments,
       count(*) FILTER (principal_due > principal_collected + 1) AS unpaid_installments,
       sum(principal_due) AS principal_due, sum(principal_collected) AS principal_collected,
       sum(principal_collected) / nullif(sum(principal_due), 0) AS repayment_rate
FROM installment_rows
GROUP BY 1, 2
