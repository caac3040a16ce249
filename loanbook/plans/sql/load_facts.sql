-- Uses: screened_facts
SELECT table_name, date_id // 10000 AS year, count(*) AS row_count, sum(amount) AS amount,
       count(*) FILTER (NOT has_officer) AS no_officer,
       if(table_name = 'fact_installment', NULL, count(*) FILTER (NOT has_client)) AS no_client
FROM screened_facts
WHERE reason IS NULL
GROUP BY 1, 2
