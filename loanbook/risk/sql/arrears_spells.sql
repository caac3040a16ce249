-- Uses: month_end_snapshots
SELECT loan_id, min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id,
       count(*)::INT AS months, max(dpd) AS peak_dpd,
       first(outstanding ORDER BY snapshot_id) AS opening_outstanding,
       CASE WHEN last_snapshot_id = 20240930 THEN 'open'
            WHEN count(next_snapshot_id) = count(*) THEN 'cured'
            ELSE 'settled' END AS outcome
FROM (
    SELECT *, count(*) FILTER (dpd <= 30) OVER life AS healthy_months_before,
           lead(snapshot_id) OVER life AS next_snapshot_id
    FROM month_end_snapshots
    WINDOW life AS (PARTITION BY loan_id ORDER BY snapshot_id)
)
WHERE dpd > 30
GROUP BY loan_id, healthy_months_before
