-- Uses: member_loans
WITH RECURSIVE linked AS (
    SELECT child.loan_id, child.start_date, min(parent.loan_id) AS parent_loan_id
    FROM member_loans AS child
    LEFT JOIN member_loans AS parent
        ON parent.member_code = child.member_code AND parent.settled_date = child.start_date
       AND parent.start_date < child.start_date
    GROUP BY ALL
), descended AS (
    SELECT *, loan_id AS root_loan_id, start_date AS root_start, 0 AS depth
    FROM linked WHERE parent_loan_id IS NULL
    UNION ALL
    SELECT linked.*, root_loan_id, root_start, depth + 1
    FROM linked JOIN descended ON linked.parent_loan_id = descended.loan_id
)
SELECT loan_id, parent_loan_id, root_loan_id, depth, (start_date - root_start)::INT AS chain_days,
       count(*) OVER (PARTITION BY root_loan_id) AS chain_loans
FROM descended
