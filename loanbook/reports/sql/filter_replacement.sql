-- Uses: loan_star_view
WITH cells AS (
    SELECT snapshot_id, gender, dpd > 90 AS is_par90, sum(outstanding) AS outstanding,
           sum(outstanding) FILTER (dpd > 30) AS par30_amount
    FROM loan_star_view
    GROUP BY ALL
)
SELECT own.snapshot_id, own.gender, own.is_par90, own.outstanding,
       women.outstanding AS women_outstanding, late.outstanding AS par90_amount, own.par30_amount,
       women.outstanding / nullif(own.outstanding, 0) AS women_share,
       late.outstanding / nullif(own.outstanding, 0) AS par90_ratio
FROM cells AS own
LEFT JOIN cells AS women
    ON women.snapshot_id = own.snapshot_id AND women.is_par90 = own.is_par90
   AND women.gender = 'Femme'
LEFT JOIN cells AS late
    ON late.snapshot_id = own.snapshot_id AND late.gender IS NOT DISTINCT FROM own.gender
   AND late.is_par90
