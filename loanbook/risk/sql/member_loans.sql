-- Uses: clean_loans, loan_attribution
SELECT member_code, loan_id, start_date, settled_date, status
FROM clean_loans JOIN loan_attribution USING (loan_id)
WHERE status IN ('DC', 'SD', 'PE') AND start_date IS NOT NULL AND member_code IS NOT NULL
