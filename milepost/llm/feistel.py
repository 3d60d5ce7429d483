"""A keyed permutation of short lists of bounded integers, as a Spark expression."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.llm.columns import let

NUM_ROUNDS = 10

# Maps a symbol's value and index to the minimum and the size of its range.
RangeFunction = Callable[[Column, Column], tuple[Column | int, Column | int]]


class FeistelCipher:
    """An alternating Feistel network over mixed radices, with keyed SHA-256 as its round function.

    The symbols at even and odd indices form the two halves. Each round adds a keyed hash of one half to the other,
    symbol by symbol and modulo each symbol's radix. Rounds are invertible given the key, so distinct inputs never
    collide. Outputs always stay in range, so no cycle walking is needed.
    """

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("pseudonyms need a secret")
        self._key = hashlib.sha256(secret.encode()).hexdigest()

    def permute(
        self, symbols: Column, range_fn: RangeFunction, tweak: Column
    ) -> Column:
        """Encrypt ``symbols`` with the permutation selected by ``tweak``.

        ``range_fn`` must return the same range for every value in that range.
        """

        def encode_symbol(symbol: Column, index: Column) -> Column:
            min_value, radix = map(F.lit, range_fn(symbol, index))
            return F.struct(
                (symbol - min_value).alias("digit"),
                min_value.alias("least"),
                radix.alias("size"),
            )

        def encrypt(encoded: Column) -> Column:
            def apply_round(digits: Column, round_index: Column) -> Column:
                def shift_digits(digest: Column) -> Column:
                    def shift_digit(digit: Column, index: Column) -> Column:
                        radix = encoded[index]["size"]
                        shifted = (
                            digit + F.pmod(F.xxhash64(digest, index), radix)
                        ) % radix
                        return F.when(
                            index % 2 == round_index % 2, shifted.cast("int")
                        ).otherwise(digit)

                    return F.transform(digits, shift_digit)

                unchanged_half = F.filter(
                    digits, lambda _, index: index % 2 != round_index % 2
                )
                message = F.concat(
                    F.array(round_index), encoded["size"], unchanged_half
                ).cast("array<string>")
                return let(
                    F.sha2(F.concat_ws(",", F.lit(self._key), message, tweak), 256),
                    shift_digits,
                )

            digits = F.aggregate(
                F.lit(list(range(NUM_ROUNDS))),
                encoded["digit"].cast("array<int>"),
                apply_round,
            )
            return F.zip_with(
                digits, encoded["least"], lambda digit, min_value: digit + min_value
            )

        return let(F.transform(symbols, encode_symbol), encrypt)
