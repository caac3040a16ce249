-- What arrears_early_warning returns besides its score.
-- Uses: loan_standings
SELECT loan_id, dpd, lead(dpd, 1, 0) OVER (PARTITION BY loan_id ORDER BY as_of) > 30 AS went_late
FROM loan_standings
WHERE snapshot_id IN (20240630, 20240930)
QUALIFY snapshot_id = 20240630 AND dpd <= 30
