-- Uses: loan_star_view
WITH shares AS (
    SELECT snapshot_id, attribute, [attribute_value] AS label,
           sum(outstanding) / nullif(any_value(portfolio), 0) AS share,
           sum(if(dpd > 30, outstanding, 0)) / nullif(sum(outstanding), 0) AS rate,
           sum(if(dpd > 30, outstanding, 0)) / nullif(any_value(portfolio), 0) AS contribution
    FROM (
        SELECT *, sum(outstanding) OVER (PARTITION BY snapshot_id) AS portfolio,
               unnest(['branch_code', 'segment', 'client_type']) AS attribute,
               unnest([branch_code, segment, client_type]) AS attribute_value
        FROM loan_star_view
    )
    GROUP BY ALL
)
SELECT snapshot_id, attribute, label[1] AS attribute_value,
       opening.share AS opening_share, closing.share AS closing_share,
       opening.rate AS opening_par30_ratio, closing.rate AS closing_par30_ratio,
       coalesce((closing.share - opening.share) * (opening.rate + closing.rate) / 2,
                coalesce(closing.contribution, 0) - coalesce(opening.contribution, 0))
           AS mix_effect,
       coalesce((closing.rate - opening.rate) * (opening.share + closing.share) / 2, 0)
           AS rate_effect
FROM (SELECT * FROM shares WHERE snapshot_id > 20220930) AS closing
FULL JOIN (
    SELECT * REPLACE (snapshot_id + 10000 AS snapshot_id) FROM shares WHERE snapshot_id < 20240930
) AS opening USING (snapshot_id, attribute, label)
