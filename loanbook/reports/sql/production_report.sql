-- Uses: fact_disbursement
SELECT snapshot_id, slice_type, slice_value, count(*) AS disbursed_loans,
       sum(disbursed) AS disbursed_amount,
       sum(disbursed) FILTER (is_written_off) AS lost_production,
       lost_production / nullif(disbursed_amount, 0) AS production_loss_ratio
FROM (
    SELECT *, unnest(['all', 'branch', 'product']) AS slice_type,
           unnest(['all', branch_code, product_code]) AS slice_value
    FROM fact_disbursement
)
GROUP BY 1, 2, 3
