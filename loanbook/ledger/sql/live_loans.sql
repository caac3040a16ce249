-- Each disbursed loan at each month-end on which it is live, written-off loans included.
-- Uses: clean_loans, month_ends
SELECT *
FROM clean_loans
JOIN month_ends ON as_of >= start_date AND as_of < coalesce(settled_date, DATE '9999-12-31')
WHERE status IN ('DC', 'SD', 'PE')
