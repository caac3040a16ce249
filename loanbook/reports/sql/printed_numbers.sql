-- Each slice's numbers with one decimal, rounded in whole-number arithmetic.
-- Uses: slice_totals
WITH fractions AS (
    SELECT snapshot_id, slice_type, slice_value,
           unnest(['healthy', 'growth', 'par30', 'women', 'billions']) AS figure,
           (10000 * unnest([100 * healthy_amount, 100 * abs(outstanding_change), 100 * par30_amount,
                            100 * women_amount, outstanding]))::HUGEINT AS above,
           (10000 * unnest([outstanding, abs(outstanding_prior_year), outstanding,
                            outstanding, 1000000000]))::HUGEINT AS below
    FROM slice_totals
), printed AS (
    SELECT *, (abs(above) * 100 // nullif(abs(below), 0) + 5) // 10 AS tenths,
           if(tenths > 0 AND sign(above) != sign(below), '-', '')
               || (tenths // 10) || ',' || (tenths % 10) AS digits
    FROM fractions
)
SELECT snapshot_id, slice_type, slice_value,
       max(digits || '%') FILTER (figure = 'healthy') AS healthy,
       max(digits || '%') FILTER (figure = 'growth') AS growth,
       max(digits || '%') FILTER (figure = 'par30') AS par30,
       max(digits || '%') FILTER (figure = 'women') AS women,
       max(digits) FILTER (figure = 'billions') AS billions
FROM printed
GROUP BY ALL
