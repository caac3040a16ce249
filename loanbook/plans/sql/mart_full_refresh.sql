-- Uses: load_dimensions, screened_facts
SELECT table_name, count(*) - count(reason) AS row_count, count(reason) AS rejected_count,
       sum(amount) FILTER (reason IS NULL) AS amount
FROM screened_facts
GROUP BY ALL
UNION ALL
SELECT *, NULL FROM load_dimensions WHERE table_name LIKE 'dim%'
