SELECT count(*) AS n_rows, (SELECT count(*) FROM ({{result_fields}})) AS n_columns FROM result_feed
