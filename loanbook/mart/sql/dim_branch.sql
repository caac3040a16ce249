SELECT code AS branch_code,
       CASE WHEN regexp_full_match(code, 'K(0[1-9]|10)') THEN 'Agence ' || right(code, 2)
            WHEN code = 'HQ1' THEN 'Siege (DG)'
            ELSE code END AS branch_name,
       NULL::VARCHAR AS city
FROM (SELECT upper(rtrim(branch_code, ' ')) AS code FROM branches)
