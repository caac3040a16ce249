-- Uses: screened_dimensions, screened_facts
SELECT table_name, row_key, 0 AS date_id, reason FROM screened_dimensions WHERE reason IS NOT NULL
UNION ALL
SELECT table_name, loan_id, date_id, reason FROM screened_facts WHERE reason IS NOT NULL
