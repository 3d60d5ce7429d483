"""Format-preserving PII pseudonymisation using only built-in Spark functions.

A pseudonym is a keyed permutation of the value, so the mapping is deterministic across documents and runs, has no
collisions, and needs no lookup table or shuffle. Anyone with the secret can reverse it, and Spark exposes a hash of the
secret in query plans: treat plans and event logs as being as sensitive as the secret itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.columns import (
    let,
    extract_matches,
    replace_matches,
    with_struct_fields,
)
from milepost.llm.feistel import FeistelCipher
from milepost.llm.pii_formats import FORMATS, PiiFormat

# A match must not be part of a longer word or number, except that a date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?:(?![0-9A-Za-z]|\.[0-9])|(?=T\d\d:))"


def pseudonymise_column(
    text: Column, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Return a struct of the pseudonymised ``text`` and ``pii_kinds``, the kind of each replaced value in text order."""
    cipher = FeistelCipher(secret)
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"

    def pseudonymise_match(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            outcome = F.struct(
                F.lit(fmt.kind).alias("kind"),
                fmt.pseudonym(value, cipher).alias("pseudonym"),
            )
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), outcome)

        return F.struct(
            value.alias("value"), F.coalesce(*map(try_format, formats)).alias("outcome")
        )

    def apply_replacements(matches: Column) -> Column:
        replacements = F.transform(
            matches,
            lambda match: F.coalesce(match["outcome"]["pseudonym"], match["value"]),
        )
        kinds = F.filter(
            matches["outcome"], lambda outcome: outcome["pseudonym"].isNotNull()
        )["kind"]
        new_text = F.when(
            F.size(matches) > 0, replace_matches(text, pattern, replacements)
        ).otherwise(text)
        return F.struct(new_text.alias("text"), kinds.alias("pii_kinds"))

    # Every format contains a digit or an @, and prefiltering on those is far cheaper than running the full regex.
    candidates = F.when(text.rlike("[0-9@]"), extract_matches(text, pattern)).otherwise(
        F.array()
    )
    return let(F.transform(candidates, pseudonymise_match), apply_replacements)


def pseudonymise(
    docs: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    text_column: str = "text",
) -> DataFrame:
    """Pseudonymise the PII in each text and add ``pii_kinds``, overwriting any existing column of that name.

    Replaces email local parts, IBANs and card numbers with valid check digits, phone numbers, issuable US SSNs, IPv4
    addresses, and valid dates from 1900 to 2099. Each pseudonym passes the same validation; invalid values are left
    unchanged. As with any permutation, a value occasionally maps to itself: about 1 in N for a format with N values.
    Null and empty texts are unchanged and have no kinds. Long texts are not truncated, and duplicate rows get identical
    output. If several formats match, the first listed takes precedence. Empty input produces empty output.
    Consecutive card numbers in four-digit groups, separated only by other such groups, count as one value.
    """
    result = pseudonymise_column(F.col(text_column).cast("string"), secret, formats)
    return with_struct_fields(
        docs, result.cast(f"struct<`{text_column}`: string, pii_kinds: array<string>>")
    )
