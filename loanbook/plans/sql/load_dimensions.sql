-- Uses: screened_dimensions
SELECT table_name, count(*) - count(reason) AS row_count, count(reason) AS rejected_count
FROM screened_dimensions
GROUP BY ALL
UNION ALL
VALUES ('dim_calendar', 4018, 0), ('dim_arrears_class', 5, 0), ('dim_snapshot', 3, 0),
       ('fact_loan_snapshot', 0, 0), ('fact_installment', 0, 0), ('fact_disbursement', 0, 0)
