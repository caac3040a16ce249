-- Uses: sliced_installments
SELECT slice_type, slice_value, coalesce(strftime(due_date, '%Y-%m'), 'all') AS year_month,
       sum(due) AS principal_due, sum(collected) AS principal_collected,
       sum(collected) / nullif(sum(due), 0) AS repayment_rate
FROM sliced_installments
GROUP BY slice_type, slice_value, ROLLUP (strftime(due_date, '%Y-%m'))
