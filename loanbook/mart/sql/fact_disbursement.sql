-- Uses: clean_loans, loan_attribution
SELECT loan_id, (year(start_date) * 10000 + 930)::INT AS snapshot_id,
       strftime(start_date, '%Y%m%d')::INT AS start_date_id,
       branch_code, officer_code, product_code, member_code,
       principal AS disbursed, status AS final_status, status = 'PE' AS is_written_off
FROM clean_loans JOIN loan_attribution USING (loan_id, branch_code)
WHERE status IN ('DC', 'SD', 'PE')
  AND year(start_date) BETWEEN 2022 AND 2024 AND month(start_date) <= 9
