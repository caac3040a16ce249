-- Uses: loan_star_view, loan_attribution
WITH masked AS (
    SELECT snapshot_id, total_mask,
           if(total_mask & 4 = 0, branch_code, NULL) AS branch_code,
           if(total_mask & 2 = 0, segment, NULL) AS segment,
           if(total_mask & 1 = 0, gender, NULL) AS gender,
           member_code, officer_code, outstanding, dpd
    FROM (
        SELECT *, unnest(range(8))::INT AS total_mask
        FROM loan_star_view JOIN loan_attribution USING (loan_id, branch_code)
    )
)
SELECT snapshot_id, total_mask, branch_code, segment, gender, count(*) AS active_loans,
       count(DISTINCT [member_code]) AS borrowers, count(DISTINCT [officer_code]) AS officer_count,
       sum(outstanding) AS outstanding,
       sum(outstanding) FILTER (dpd > 30) / nullif(sum(outstanding), 0) AS par30_ratio,
       sum(outstanding) FILTER (size_rank <= 10) / nullif(sum(outstanding), 0)
           AS top10_concentration
FROM (
    SELECT *, rank() OVER (PARTITION BY snapshot_id, total_mask, branch_code, segment, gender
                           ORDER BY outstanding DESC) AS size_rank
    FROM masked
)
GROUP BY 1, 2, 3, 4, 5
