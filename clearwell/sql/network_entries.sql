SELECT *, unnest(reseaux) AS entry FROM ({{stored_rows}})
