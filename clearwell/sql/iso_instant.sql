-- An expression: the column date_text on the UTC clock, or null unless it is valid ISO-8601.
CASE WHEN regexp_full_match(
    date_text,
    '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
) THEN
    try_cast(regexp_extract(date_text, '^.{10}(T.{8}(\.\d{1,6})?)?') AS TIMESTAMP)
    - to_minutes(
        if(regexp_matches(date_text, 'T.*-'), -1, 1)
        * coalesce(
            try_cast(regexp_extract(date_text, 'T.*[+-](\d\d):', 1) AS INTEGER) * 60
            + try_cast(right(date_text, 2) AS INTEGER),
            0
        )
    )
END
