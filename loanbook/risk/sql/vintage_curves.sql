-- Uses: fact_disbursement, month_ends, loan_standings
SELECT strftime(started, '%Y-%m') AS cohort,
       date_diff('month', started, as_of)::INT AS months_on_book,
       count(*) AS cohort_loans, coalesce(sum(disbursed), 0) AS disbursed_amount,
       sum(if(dpd > 30, outstanding, 0)) AS par30_amount,
       par30_amount / nullif(disbursed_amount, 0) AS par30_share,
       count(*) FILTER (worst_so_far > 30) AS ever_par30_loans
FROM (
    SELECT strptime(start_date_id::VARCHAR, '%Y%m%d')::DATE AS started, as_of, disbursed, dpd,
           outstanding, max(dpd) OVER (PARTITION BY loan_id ORDER BY as_of) AS worst_so_far
    FROM fact_disbursement
    JOIN month_ends ON month_ends.snapshot_id >= start_date_id
    LEFT JOIN loan_standings USING (loan_id, as_of)
)
GROUP BY 1, 2
