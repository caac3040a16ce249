-- The 33 month-ends from January 2022 to September 2024.
SELECT last_day(opening) AS as_of, strftime(last_day(opening), '%Y%m%d')::INT AS snapshot_id
FROM generate_series(DATE '2022-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) AS months(opening)
