-- Uses: clean_loans, clean_schedule, clean_payments
SELECT year(start_date)::INT AS start_year, branch_code, count(*) AS written_off_loans,
       coalesce(sum(principal), 0) AS original_principal,
       coalesce(sum(due), 0) AS scheduled, coalesce(sum(paid), 0) AS repaid,
       scheduled - repaid AS unpaid, unpaid / nullif(scheduled, 0) AS loss_severity
FROM clean_loans
LEFT JOIN (
    SELECT loan_id, sum(principal_due) AS due FROM clean_schedule GROUP BY ALL
) USING (loan_id)
LEFT JOIN (
    SELECT loan_id, sum(principal_paid) AS paid
    FROM clean_payments WHERE paid_date <= DATE '2024-09-30'
    GROUP BY ALL
) USING (loan_id)
WHERE status = 'PE'
GROUP BY 1, 2
