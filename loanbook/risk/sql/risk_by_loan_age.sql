-- Uses: loan_standings, loan_attribution, client_profiles
SELECT snapshot_id,
       CASE WHEN as_of - start_date > 730 THEN '>730'
            WHEN as_of - start_date > 365 THEN '366-730'
            WHEN as_of - start_date > 180 THEN '181-365'
            WHEN as_of - start_date > 90 THEN '91-180'
            ELSE '0-90' END AS age_band,
       CASE WHEN join_date IS NULL THEN 'unknown'
            WHEN start_date - join_date > 365 THEN 'established'
            ELSE 'new' END AS tenure_band,
       count(*) AS active_loans, sum(outstanding) AS outstanding,
       sum(outstanding) FILTER (dpd > 30) / nullif(sum(outstanding), 0) AS par30_ratio,
       sum(outstanding) FILTER (dpd > 120) / nullif(sum(outstanding), 0) AS par120_ratio
FROM loan_standings
JOIN loan_attribution USING (loan_id)
LEFT JOIN client_profiles USING (member_code)
WHERE month(as_of) = 9 AND status != 'PE'
GROUP BY 1, 2, 3
