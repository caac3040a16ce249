-- Uses: member_loans
SELECT year(start_date)::INT AS start_year, loan_cycle, count(*) AS loan_count,
       count(*) FILTER (status = 'PE') AS written_off_loans,
       count(*) FILTER (is_settled) AS settled_loans,
       count(*) FILTER (is_settled AND next_start <= settled_date + 90) AS renewed_loans,
       renewed_loans / nullif(settled_loans, 0) AS retention_rate
FROM (
    SELECT *, row_number() OVER turns::INT AS loan_cycle, lead(start_date) OVER turns AS next_start,
           status = 'SD' AND settled_date <= DATE '2024-06-30' AS is_settled
    FROM member_loans
    WINDOW turns AS (PARTITION BY member_code ORDER BY start_date, loan_id)
)
GROUP BY 1, 2
