-- Uses: month_end_snapshots
WITH RECURSIVE moves AS (
    SELECT branch_code, class_id AS state,
           lead(class_id, 1, 6) OVER (PARTITION BY loan_id ORDER BY snapshot_id) AS target
    FROM month_end_snapshots
    QUALIFY snapshot_id BETWEEN 20230930 AND 20240831
), chances AS (
    SELECT branch_code, state, target,
           count(*) / sum(count(*)) OVER (PARTITION BY branch_code, state) AS chance
    FROM moves
    GROUP BY 1, 2, 3
), projected AS (
    SELECT branch_code, 0 AS months_ahead, class_id AS state, count(*)::DOUBLE AS loan_count
    FROM month_end_snapshots WHERE snapshot_id = 20240930
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT branch_code, months_ahead + 1, coalesce(target, state),
           sum(loan_count * coalesce(chance, 1))
    FROM projected LEFT JOIN chances USING (branch_code, state)
    WHERE months_ahead < 24
    GROUP BY 1, 2, 3
)
SELECT branch_code, months_ahead, listed AS state,
       sum(if(listed = state, loan_count, 0)) AS expected_loans
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS listed FROM projected)
GROUP BY 1, 2, 3
