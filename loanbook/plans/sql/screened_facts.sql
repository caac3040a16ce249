-- Every fact row, with the reason for refusing it, if any, and whether its ids can be looked up.
-- Uses: fact_rows, screened_dimensions
WITH kept AS (SELECT table_name AS parent, row_key FROM screened_dimensions WHERE reason IS NULL)
SELECT fact_rows.*,
       CASE WHEN length(loan_id) > 15 THEN 'width'
            WHEN calendar_id NOT BETWEEN 20150101 AND 20251231 THEN 'calendar'
            WHEN branch.row_key IS NULL THEN 'branch'
            WHEN product_code IS NOT NULL AND product.row_key IS NULL THEN 'product' END AS reason,
       officer.row_key IS NOT NULL AS has_officer,
       client.row_key IS NOT NULL AS has_client
FROM fact_rows
LEFT JOIN kept AS branch ON branch.parent = 'dim_branch' AND branch.row_key = branch_code
LEFT JOIN kept AS product ON product.parent = 'dim_product' AND product.row_key = product_code
LEFT JOIN kept AS officer ON officer.parent = 'dim_officer' AND officer.row_key = officer_code
LEFT JOIN kept AS client ON client.parent = 'dim_client' AND client.row_key = member_code
