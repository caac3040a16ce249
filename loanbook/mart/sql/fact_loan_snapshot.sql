-- Uses: loan_standings, loan_attribution
SELECT snapshot_id, loan_id, strftime(start_date, '%Y%m%d')::INT AS start_date_id, branch_code,
       officer_code, product_code, member_code, class_id, principal, outstanding, dpd
FROM loan_standings JOIN loan_attribution USING (loan_id, branch_code)
WHERE month(as_of) = 9 AND status != 'PE'
