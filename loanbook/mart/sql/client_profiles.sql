-- The client dimension without its ids, whose order is open. A member's first card decides.
SELECT DISTINCT ON (members.member_code)
       upper(rtrim(members.member_code, ' ')) AS member_code,
       client_type,
       if(client_type = 'Individu',
          coalesce(MAP {'F': 'Femme', 'M': 'Homme'}[sex], 'Indetermine'),
          client_type) AS gender,
       join_date::DATE AS join_date,
       year(join_date)::INT AS join_year
FROM members
JOIN (
    SELECT member_code, 1, 'Individu', upper(rtrim(sex, ' ')) FROM individuals
    UNION ALL SELECT member_code, 2, 'Entreprise', NULL FROM companies
    UNION ALL SELECT member_code, 3, 'Groupe', NULL FROM member_groups
) AS cards(holder, precedence, client_type, sex)
    ON upper(rtrim(holder, ' ')) = upper(rtrim(members.member_code, ' '))
ORDER BY members.member_code, precedence, sex NULLS LAST
