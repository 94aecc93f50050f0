-- A select list: the latest value of each column other than code, seen_at and detail.
any_value(
    COLUMNS(* EXCLUDE (code, seen_at, detail))
    ORDER BY seen_at DESC NULLS LAST, COLUMNS(* EXCLUDE (code, seen_at, detail)) DESC
)
