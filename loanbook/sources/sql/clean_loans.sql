SELECT upper(rtrim(loan_id, ' ')) AS loan_id,
       left(upper(rtrim(loan_id, ' ')), 3) AS branch_code,
       upper(rtrim(application_ref, ' ')) AS application_ref,
       start_date, settled_date, principal,
       upper(rtrim(status, ' ')) AS status
FROM loans
