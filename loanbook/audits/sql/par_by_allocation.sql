-- Oldest first, an installment gets what is left of all payments once the earlier ones are full.
-- Uses: loan_standings, installment_standings
WITH allocated AS (
    SELECT *, sum(paid) OVER loan - coalesce(sum(greatest(due, 0)) OVER earlier, 0) AS left_for_it
    FROM installment_standings
    WHERE month(as_of) = 9
    WINDOW loan AS (PARTITION BY snapshot_id, loan_id),
           earlier AS (PARTITION BY snapshot_id, loan_id ORDER BY due_date NULLS LAST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT snapshot_id, branch_code, sum(outstanding) AS outstanding,
       sum(if(dpd > 30, outstanding, 0)) AS par30_amount,
       sum(if(behind, outstanding, 0)) AS par30_amount_oldest_first,
       count(*) FILTER (dpd > 30 AND behind IS NOT TRUE) AS cleared_loans
FROM loan_standings
JOIN (
    SELECT snapshot_id, loan_id,
           bool_or(due - greatest(left_for_it, 0) > 1 AND due_date < as_of - 30) AS behind
    FROM allocated
    GROUP BY ALL
) USING (snapshot_id, loan_id)
WHERE status != 'PE'
GROUP BY 1, 2
