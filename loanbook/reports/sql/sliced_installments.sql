-- Uses: installment_rows
SELECT due_date, principal_due AS due, principal_collected AS collected,
       unnest(['all', 'branch', 'product']) AS slice_type,
       unnest(['all', branch_code, product_code]) AS slice_value
FROM installment_rows
