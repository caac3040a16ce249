-- The Gini sums each exposure's differences to all the larger ones.
-- Uses: fact_loan_snapshot
WITH exposures AS (
    SELECT snapshot_id, area AS branch_code, member_code, sum(outstanding) AS own
    FROM (SELECT *, unnest([branch_code, 'all']) AS area FROM fact_loan_snapshot)
    WHERE member_code IS NOT NULL
    GROUP BY ALL
    HAVING own > 0
)
SELECT snapshot_id, branch_code, count(*) AS borrowers, sum(own) AS exposure,
       sum((own / whole) ** 2) AS hhi,
       sum(larger_total - larger_count * own) / (borrowers * exposure) AS gini,
       count(*) FILTER (2 * larger_total < whole) AS borrowers_for_half
FROM (
    SELECT *, sum(own) OVER (PARTITION BY snapshot_id, branch_code) AS whole,
           coalesce(sum(own) OVER larger, 0) AS larger_total, count(*) OVER larger AS larger_count
    FROM exposures
    WINDOW larger AS (PARTITION BY snapshot_id, branch_code ORDER BY own DESC, member_code
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY 1, 2
