-- Uses: loan_years
SELECT snapshot_id, branch_code, measure,
       sum(coalesce(was, 0)) AS opening,
       sum(if(was IS NULL, became, 0)) AS entered,
       sum(coalesce(became - was, 0)) AS continuing_change,
       sum(if(became IS NULL, was, 0)) AS departed,
       sum(coalesce(became, 0)) AS closing
FROM (
    SELECT *, 'outstanding' AS measure, old_balance AS was, new_balance AS became FROM loan_years
    UNION ALL
    SELECT *, 'par30_amount', if(old_class < 3, 0, old_balance), if(new_class < 3, 0, new_balance)
    FROM loan_years
)
GROUP BY ALL
