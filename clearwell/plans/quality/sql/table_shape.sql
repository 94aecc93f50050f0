SELECT
    'raw_results' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE raw_results)) AS n_columns
FROM raw_results
UNION ALL
SELECT 'result_feed', count(*), (SELECT count(*) FROM (DESCRIBE result_feed)) FROM result_feed
UNION ALL
SELECT 'narrow_results', count(*), (SELECT count(*) FROM (DESCRIBE narrow_results))
FROM narrow_results
