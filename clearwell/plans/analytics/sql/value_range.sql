-- A select list: the count, range and mean of a group's measures.
count(*) AS n_readings,
min(resultat_numerique) AS value_min,
avg(resultat_numerique) AS value_mean,
max(resultat_numerique) AS value_max
