-- Uses: fact_disbursement, clean_loans, clean_applications, latest_applications, dim_officer
WITH originated AS (
    SELECT snapshot_id, disbursed, is_written_off, latest.officer_code AS holder,
           (SELECT officer_code
            FROM clean_applications AS version
            WHERE version.application_ref = loan.application_ref
              AND version.validated_at::DATE <= loan.start_date
            ORDER BY validated_at DESC, officer_code NULLS LAST
            LIMIT 1) AS originator
    FROM fact_disbursement
    JOIN clean_loans AS loan USING (loan_id)
    LEFT JOIN latest_applications AS latest ON latest.application_ref = loan.application_ref
), compared AS (
    SELECT originated.*, maker.officer_label,
           maker.officer_code IS DISTINCT FROM keeper.officer_code AS moved
    FROM originated
    LEFT JOIN dim_officer AS maker ON maker.officer_code = originator
    LEFT JOIN dim_officer AS keeper ON keeper.officer_code = holder
)
SELECT snapshot_id, officer_label,
       count(*) AS originated_loans, sum(disbursed) AS originated_amount,
       count(*) FILTER (moved) AS transferred_loans,
       count(*) FILTER (moved AND holder IN ('900K01', '900K04')) AS sent_to_recovery,
       coalesce(sum(disbursed) FILTER (is_written_off), 0) AS lost_production,
       coalesce(sum(disbursed) FILTER (is_written_off AND moved), 0) AS lost_after_transfer,
       lost_production / nullif(originated_amount, 0) AS production_loss_ratio
FROM compared
GROUP BY 1, 2
