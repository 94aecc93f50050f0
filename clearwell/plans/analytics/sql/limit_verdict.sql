-- An aggregate: true if a row of the group fails a limit, else false if one conforms, else null.
CASE
    WHEN bool_or('N' IN (conformite_limites_bact_prelevement, conformite_limites_pc_prelevement))
        THEN true
    WHEN bool_or('C' IN (conformite_limites_bact_prelevement, conformite_limites_pc_prelevement))
        THEN false
END
