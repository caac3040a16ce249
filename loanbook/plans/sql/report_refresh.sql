-- Uses: screened_facts, clean_loans, installment_rows, client_profiles
WITH kept AS (
    SELECT screened_facts.*, principal, status, gender
    FROM screened_facts
    JOIN clean_loans USING (loan_id)
    LEFT JOIN client_profiles USING (member_code)
    WHERE reason IS NULL
), stock AS (
    SELECT date_id AS snapshot_id, sum(amount) AS outstanding, sum(principal) AS original_principal,
           count(*) AS active_loans,
           count(DISTINCT [if(has_client, member_code, NULL)]) AS borrowers,
           count(DISTINCT [if(has_officer, officer_code, NULL)]) AS officer_count,
           sum(amount) FILTER (class_id >= 3) AS par30_amount,
           sum(amount) FILTER (class_id >= 4) AS par90_amount,
           sum(amount) FILTER (class_id = 5) AS par120_amount,
           outstanding - coalesce(par30_amount, 0) AS healthy_amount,
           outstanding / active_loans AS avg_outstanding_per_loan,
           outstanding / officer_count AS avg_outstanding_per_officer,
           par30_amount / nullif(outstanding, 0) AS par30_ratio,
           par90_amount / nullif(outstanding, 0) AS par90_ratio,
           par120_amount / nullif(outstanding, 0) AS par120_ratio,
           healthy_amount / nullif(outstanding, 0) AS healthy_ratio,
           sum(amount) FILTER (has_client AND gender = 'Femme') / nullif(outstanding, 0)
               AS women_share,
           sum(amount) FILTER (size_rank <= 10) / nullif(outstanding, 0) AS top10_concentration
    FROM (
        SELECT *, rank() OVER (PARTITION BY date_id ORDER BY amount DESC) AS size_rank
        FROM kept WHERE table_name = 'fact_loan_snapshot'
    )
    GROUP BY 1
), production AS (
    SELECT date_id AS snapshot_id, count(*) AS disbursed_loans, sum(amount) AS disbursed_amount,
           sum(amount) FILTER (status = 'PE') AS lost_production,
           lost_production / nullif(disbursed_amount, 0) AS production_loss_ratio
    FROM kept WHERE table_name = 'fact_disbursement'
    GROUP BY 1
), collections AS (
    SELECT sum(principal_due) AS principal_due, sum(principal_collected) AS principal_collected,
           sum(principal_due) FILTER (month(due_date) <= 9) AS principal_due_ytd,
           sum(principal_collected) FILTER (month(due_date) <= 9) AS principal_collected_ytd
    FROM installment_rows
    SEMI JOIN kept ON table_name = 'fact_installment'
        AND kept.loan_id = installment_rows.loan_id AND date_id = due_date_id
), wide AS (
    SELECT *,
           principal_collected / nullif(principal_due, 0) AS repayment_rate,
           principal_collected_ytd / nullif(principal_due_ytd, 0) AS repayment_rate_ytd,
           coalesce(outstanding - outstanding_prior_year, outstanding, -outstanding_prior_year)
               AS outstanding_change,
           outstanding_change / nullif(outstanding_prior_year, 0) AS outstanding_growth
    FROM (SELECT unnest([20220930, 20230930, 20240930]) AS snapshot_id, * FROM collections)
    LEFT JOIN stock USING (snapshot_id)
    LEFT JOIN production USING (snapshot_id)
    LEFT JOIN (
        SELECT snapshot_id + 10000 AS snapshot_id, outstanding AS outstanding_prior_year,
               par30_ratio AS par30_ratio_prior_year
        FROM stock
    ) USING (snapshot_id)
)
SELECT snapshot_id::INT AS snapshot_id, measure, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM wide)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE snapshot_id)))
