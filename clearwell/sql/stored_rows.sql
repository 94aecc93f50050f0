-- The raw table on the UTC clock, so that nothing built on it depends on the session time zone.
SELECT * REPLACE (make_timestamp(epoch_us(date_prelevement)) AS date_prelevement)
FROM raw_results
