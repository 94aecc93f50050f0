coalesce(json_array_length(doc, '$.reseaux'), 0)::BIGINT AS n_reseaux
