-- The exact counts that approx_borrower_reach estimates.
-- Uses: live_loans, loan_attribution
SELECT period, coalesce(branch_code, 'all') AS branch_code,
       count(DISTINCT member_code) AS borrowers, count(*) AS loan_months
FROM (
    SELECT *, unnest([strftime(as_of, '%Y-%m'), strftime(as_of, '%Y'), 'all']) AS period
    FROM live_loans JOIN loan_attribution USING (loan_id, branch_code)
    WHERE status != 'PE' AND member_code IS NOT NULL
) AS served
GROUP BY period, ROLLUP (served.branch_code)
