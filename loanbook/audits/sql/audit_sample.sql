-- Uses: fact_loan_snapshot
SELECT loan_id, branch_code, outstanding, count(*)::INT AS hits,
       hits * branch_total / 25 AS represented_amount
FROM (
    SELECT *, sum(outstanding) OVER (PARTITION BY branch_code ORDER BY loan_id) AS reach,
           sum(outstanding) OVER (PARTITION BY branch_code) AS branch_total,
           unnest(range(1, 26)) AS k
    FROM fact_loan_snapshot
    WHERE snapshot_id = 20240930 AND outstanding > 0
)
WHERE (2 * k - 1) * branch_total > 50 * (reach - outstanding)
  AND (2 * k - 1) * branch_total <= 50 * reach
GROUP BY loan_id, branch_code, outstanding, branch_total
