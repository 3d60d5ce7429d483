"""Column expressions shared by the operators. None of them runs Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    doc_id = F.col(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names. The struct is evaluated once."""
    expanded_df = df.select("*", F.inline(F.array(struct)))
    names = expanded_df.columns
    num_input_columns = len(df.columns)
    new_names = {name.lower() for name in names[num_input_columns:]}
    # Select by position to handle arbitrary column names, including duplicates.
    selected = {
        f"_{i}": name
        for i, name in enumerate(names)
        if i >= num_input_columns or name.lower() not in new_names
    }
    return (
        expanded_df.toDF(*(f"_{i}" for i in range(len(names))))
        .select(*selected)
        .toDF(*selected.values())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all its uses in ``body``; Spark does not share subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th element of ``replacements``."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, repl: F.concat_ws("", gap, repl.cast("string")),
    )
    return F.array_join(parts, "")


def extract_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with ``value``, ``start`` and exclusive ``end`` in code points."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        )

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.when(
            F.size(matches) > 0,
            F.zip_with(matches, let(strides, _prefix_sums), build_span),
        ).otherwise(F.array())

    return let(extract_matches(text, pattern), compute_spans)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in blocks of sqrt(n) elements, because each append copies the array."""

    def scan(numbers: Column, start: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(start),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        starts = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                starts,
                lambda block, start: F.slice(scan(block, start), 2, F.size(block)),
            )
        )

    block_size = F.ceil(F.sqrt(F.size(values))).cast("int")
    start_indices = F.sequence(F.lit(1), F.size(values), block_size)
    return let(
        F.transform(start_indices, lambda i: F.slice(values, i, block_size)),
        scan_blocks,
    )
