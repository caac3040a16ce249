-- Uses: installment_standings
SELECT *,
       outstanding / nullif(sum(outstanding) OVER (PARTITION BY snapshot_id, branch_code), 0)
           AS share
FROM (
    SELECT snapshot_id, left(loan_id, 3) AS branch_code,
           CASE WHEN due IS NULL OR due_date IS NULL OR paid > due THEN 'unmatched'
                WHEN due_date > as_of + 730 THEN '>730'
                WHEN due_date > as_of + 365 THEN '366-730'
                WHEN due_date > as_of + 180 THEN '181-365'
                WHEN due_date > as_of + 90 THEN '91-180'
                WHEN due_date > as_of + 30 THEN '31-90'
                WHEN due_date >= as_of THEN '0-30'
                ELSE 'overdue' END AS maturity_band,
           count(*) AS installments, sum(coalesce(due, 0) - paid) AS outstanding
    FROM installment_standings
    WHERE month(as_of) = 9 AND status != 'PE' AND coalesce(due, 0) != paid
    GROUP BY ALL
)
