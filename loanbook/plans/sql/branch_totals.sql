-- The stored facts' control totals per branch, after a full refresh.
-- Uses: screened_facts
SELECT table_name, branch_code, count(*) AS row_count, count(DISTINCT loan_id) AS loan_count,
       sum(amount) AS amount
FROM screened_facts
WHERE reason IS NULL
GROUP BY 1, 2
