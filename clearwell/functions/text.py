"""Name normalisation, and parsing of numbers written with a decimal comma or point."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    pandas_udf,
    regexp_extract,
    replace,
    substring,
    trim,
    when,
)

from clearwell.functions.expressions import ColumnOrName

_NUMBER = r"[0-9]+(?:[.,][0-9]+)?"


def clean_text(text: ColumnOrName) -> Column:
    """Trim spaces and convert empty strings to null, preserving case and Unicode form."""
    return nullif(trim(text), lit(""))


def name_key(name: ColumnOrName) -> Column:
    """Normalise a name into a matching key that ignores case, accents and extra whitespace.

    Spark has no Unicode normalisation, so this runs in Python over Arrow batches: apply it to
    aggregated names rather than to every row.
    """

    def normalize_names(names):
        return names.map(_normalize_name, na_action="ignore")

    return pandas_udf(normalize_names, "string")(name)


def plain_number(text: ColumnOrName) -> Column:
    """Parse text that is only a number after trimming spaces: ``-12,4`` but not ``<0,05``."""
    return _extract_number(text, rf"^ *(-?{_NUMBER}) *\z")


def percentage(text: ColumnOrName) -> Column:
    """Parse ``12,5 %`` as 12.5. Return null unless the entire text is a percentage."""
    return _extract_number(text, rf"^({_NUMBER}) *%\z")


def lower_bound(limit: ColumnOrName) -> Column:
    """180 for the limit ``>=180 et <=1050 µS/cm``; null if it states none."""
    return _extract_number(limit, rf">= *({_NUMBER})")


def upper_bound(limit: ColumnOrName) -> Column:
    """Extract the upper bound, such as 0.1 from ``<=0,1 µg/L``; null if absent."""
    return _extract_number(limit, rf"<= *({_NUMBER})")


def extract_qualifier(result_text: ColumnOrName) -> Column:
    """Return ``<`` or ``>`` for a result outside its method's measurable range, otherwise null."""
    first_char = substring(result_text, 1, 1)
    return when(first_char.isin("<", ">"), first_char)


def _extract_number(text: ColumnOrName, pattern: str) -> Column:
    # Failed casts are slow, so convert the empty string from a failed match to null first.
    number_text = nullif(regexp_extract(text, pattern, 1), lit(""))
    return replace(number_text, lit(","), lit(".")).cast("double")


def _normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", name)
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return " ".join(unaccented.upper().split())
