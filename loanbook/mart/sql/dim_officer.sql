-- Uses: dim_branch
SELECT code AS officer_code,
       rank() OVER (ORDER BY code) AS officer_id,
       printf('GEST-%03d', officer_id) AS officer_label,
       dim_branch.branch_code AS officer_branch_code,
       if(departure_date IS NULL, 'Actif', 'Parti') AS officer_status,
       if(code IN ('900K01', '900K04'), 'Recouvrement', 'Commercial') AS officer_role
FROM (
    SELECT upper(rtrim(officer_code, ' ')) AS code, upper(rtrim(branch_code, ' ')) AS home,
           departure_date
    FROM officers
)
LEFT JOIN dim_branch ON dim_branch.branch_code = home
