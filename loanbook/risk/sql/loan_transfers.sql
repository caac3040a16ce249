-- Uses: clean_applications, clean_loans, clean_schedule, clean_payments, dim_officer
WITH versions AS (
    SELECT application_ref, validated_at, min(officer_code) AS officer_code
    FROM clean_applications SEMI JOIN dim_officer USING (officer_code)
    WHERE validated_at IS NOT NULL
    GROUP BY ALL
), handovers AS (
    SELECT application_ref, validated_at AS transferred_at, validated_at::DATE AS as_of,
           lag(officer_label) OVER (PARTITION BY application_ref ORDER BY validated_at)
               AS from_officer,
           officer_label AS to_officer, officer_role AS to_role
    FROM versions JOIN dim_officer USING (officer_code)
), transfers AS (
    SELECT loan_id, transferred_at, as_of, branch_code, from_officer, to_officer, to_role
    FROM handovers JOIN clean_loans USING (application_ref)
    WHERE from_officer != to_officer AND status IN ('DC', 'SD', 'PE') AND as_of > start_date
      AND as_of <= DATE '2024-09-30' AND (settled_date IS NULL OR settled_date > as_of)
), standings AS (
    SELECT loan_id, transferred_at, due_date, sum(due) AS due, coalesce(sum(paid), 0) AS paid
    FROM (
        SELECT loan_id, transferred_at, due_date, principal_due AS due, NULL AS paid
        FROM transfers LEFT JOIN clean_schedule USING (loan_id)
        UNION ALL
        SELECT loan_id, transferred_at, due_date, NULL, principal_paid
        FROM transfers JOIN clean_payments USING (loan_id)
        WHERE paid_date <= as_of
    )
    GROUP BY ALL
)
SELECT loan_id, transferred_at, branch_code, from_officer, to_officer, to_role,
       (coalesce(sum(due), 0) - sum(paid))::DECIMAL(19, 4) AS outstanding,
       max(if(due - paid > 1 AND due_date <= as_of, as_of - due_date, 0))::INT AS dpd
FROM transfers JOIN standings USING (loan_id, transferred_at)
GROUP BY ALL
