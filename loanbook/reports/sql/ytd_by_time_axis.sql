-- Uses: installment_rows
WITH by_axis AS (
    SELECT axis, axis_value, sum(principal_due) AS principal_due,
           sum(principal_due) FILTER (month(due_date) <= 9) AS due,
           sum(principal_collected) FILTER (month(due_date) <= 9) AS collected
    FROM (
        SELECT *, unnest(['total', 'year', 'quarter', 'month', 'year_month']) AS axis,
               unnest(['all', year(due_date)::VARCHAR, quarter(due_date)::VARCHAR,
                       month(due_date)::VARCHAR, strftime(due_date, '%Y-%m')]) AS axis_value
        FROM installment_rows
    )
    GROUP BY ALL
)
SELECT own.axis, own.axis_value, own.principal_due,
       shown.due AS principal_due_ytd, shown.collected AS principal_collected_ytd,
       shown.collected / nullif(shown.due, 0) AS repayment_rate_ytd
FROM by_axis AS own
JOIN by_axis AS shown
    ON shown.axis = if(own.axis = 'month', 'total', own.axis)
   AND shown.axis_value = if(own.axis = 'month', 'all', own.axis_value)
