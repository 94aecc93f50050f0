min(date_prelevement) AS date_min, max(date_prelevement) AS date_max
