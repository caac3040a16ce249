-- Uses: sliced_installments
WITH yearly AS (
    SELECT slice_type, slice_value, year(due_date)::INT AS year,
           sum(due) AS principal_due_ytd, sum(collected) AS principal_collected_ytd,
           sum(collected) / nullif(sum(due), 0) AS repayment_rate_ytd
    FROM sliced_installments
    WHERE month(due_date) <= 9
    GROUP BY ALL
)
SELECT yearly.*, earlier.repayment_rate_ytd AS repayment_rate_ytd_prior_year
FROM yearly
LEFT JOIN yearly AS earlier
    ON earlier.year = yearly.year - 1
   AND earlier.slice_type = yearly.slice_type
   AND earlier.slice_value IS NOT DISTINCT FROM yearly.slice_value
