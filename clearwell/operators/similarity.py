"""Find strings at edit distance 1 using equi-joins instead of a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    md5,
    sequence,
    struct,
    substr,
    unhex,
    when,
)

from clearwell.storage.scratch import materialize


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return row pairs whose strings differ by one code point, as ordered structs ``a`` and ``b``.

    The strings must be distinct and non-empty. Two strings differ by a substitution exactly when
    deleting the same position from both gives the same variant, and by an insertion when a deletion
    variant of one equals the other. Every match is therefore a result, so no candidate limit is
    needed. Variants are shuffled only as hashes, keeping shuffle size linear in string length.
    """
    text = col(column)
    hashed = materialize(df.withColumn("_id", unhex(md5(text))))

    position = col("gap")
    deletion_variant = concat(
        substr(text, lit(1), position - 1), substr(text, position + 1)
    )
    exploded = hashed.select(
        "_id", text, explode(sequence(lit(1), length(text))).alias("gap")
    )
    variants = exploded.select("_id", "gap", unhex(md5(deletion_variant)).alias("rest"))

    left, right = (variants.withColumnRenamed("_id", side) for side in ("one", "other"))
    substitutions = left.join(right, ["rest", "gap"]).filter(col("one") < col("other"))
    insertions = left.select("one", col("rest").alias("other"))
    pairs = substitutions.select("one", "other").union(insertions)

    for side in ("other", "one"):
        row_struct = struct(*df.columns).alias(f"{side}_row")
        pairs = pairs.join(hashed.select(col("_id").alias(side), row_struct), side)
    left_row = col("one_row")
    right_row = col("other_row")
    verified = pairs.filter(levenshtein(left_row[column], right_row[column], 1) == 1)
    is_ordered = left_row[column] < right_row[column]
    return verified.select(
        when(is_ordered, left_row).otherwise(right_row).alias("a"),
        when(is_ordered, right_row).otherwise(left_row).alias("b"),
    ).distinct()
