-- Uses: fact_disbursement, dim_officer
SELECT *,
       if(officer_role = 'Commercial',
          rank() OVER (PARTITION BY snapshot_id, officer_role
                       ORDER BY coalesce(production_loss_ratio, 0) DESC),
          NULL)::INT AS loss_rank
FROM (
    SELECT snapshot_id, officer_label, officer_role, count(*) AS disbursed_loans,
           sum(disbursed) AS disbursed_amount,
           sum(disbursed) FILTER (is_written_off) AS lost_production,
           lost_production / nullif(disbursed_amount, 0) AS production_loss_ratio
    FROM fact_disbursement JOIN dim_officer USING (officer_code)
    GROUP BY 1, 2, 3
)
JOIN (
    SELECT snapshot_id,
           sum(disbursed) FILTER (is_written_off) / nullif(sum(disbursed), 0) AS period_loss_ratio
    FROM fact_disbursement
    GROUP BY ALL
) USING (snapshot_id)
