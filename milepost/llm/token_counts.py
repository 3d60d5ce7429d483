"""Count byte-level BPE tokens without encoding documents to token ids.

The tokenizer splits text into pre-tokens, roughly words, and never merges across their boundaries. The pieces of each
distinct pre-token are therefore counted once per corpus, and a document's token count is their frequency-weighted sum.
"""

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm.arrays import slice_by_size, offsets_to_group_ids
from milepost.llm.batches import CHUNK_SIZE, use_small_batches
from milepost.llm.columns import text_or_empty
from milepost.llm.pre_tokens import (
    PreTokenizer,
    byte_level_alphabet,
    get_special_tokens,
)
from milepost.sources.scratch import materialize

# Maximum length of a frequent pre-token. With the row limit, this bounds the size of the lookup sent to every task.
_MAX_FREQUENT_BYTES = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    frequent: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_bytes`` and ``n_tokens``, matching ``tokenizers`` with no special tokens added.

    The ``frequent`` most common pre-tokens are joined map-side, leaving a small tail with no hot keys for the shuffle
    join. This does not affect the result.

    A special token in the text counts as one token. Null and empty texts have zero tokens, and long texts are not
    truncated. Every input row gets its own count, including duplicate rows and rows with duplicate or null ids. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    specials = get_special_tokens(json.loads(tokenizer_json))
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    piece_counts = materialize(
        _count_pieces_per_pre_token(texts.select("text"), tokenizer_json, specials)
    )
    short_pre_tokens = piece_counts.filter(
        F.octet_length("pre_token") <= _MAX_FREQUENT_BYTES
    )
    head = (
        _select_most_frequent(short_pre_tokens, frequent)
        .select("pre_token", "n_pieces")
        .toArrow()
    )

    # Identical rows in a partition share a key. Unlike a row number, this key is stable across task retries.
    keyed_texts = texts.withColumn("key", F.xxhash64("text", F.spark_partition_id()))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, key LONG, n_bytes LONG, pre_token STRING, amount LONG"
    frequencies = keyed_texts.mapInArrow(
        partial(_count_pre_tokens, specials=specials, head=head), schema
    )
    # Subtotal rows have a null pre-token. Salt the join key with a second column to avoid skew on null.
    is_subtotal = F.col("pre_token").isNull()
    joined = frequencies.withColumn(
        "scatter", F.when(is_subtotal, F.col("key")).otherwise(0)
    ).join(
        piece_counts.select(
            "pre_token", "n_pieces", is_subtotal.cast("long").alias("scatter")
        ),
        ["pre_token", "scatter"],
        "left",
    )
    totals = joined.groupBy("id", "key").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.count("n_bytes").alias("copies"),
        F.expr("sum(amount * coalesce(n_pieces, 1))").alias("total"),
    )
    per_row = totals.selectExpr(
        "id", "n_bytes", "total DIV copies AS n_tokens", "explode(sequence(1, copies))"
    )
    return per_row.select(F.col("id").alias(id_column), "n_bytes", "n_tokens")


def _count_pieces_per_pre_token(
    texts: DataFrame, tokenizer_json: str, specials: list[str]
) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and ``n_pieces``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(specials)
        for chunk in _split_batches(batches):
            tokens = pre_tokenizer.split(chunk["text"])
            yield pa.record_batch(
                {
                    "pre_token": tokens.vocabulary,
                    "occurrences": np.bincount(tokens.codes),
                }
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
        byte_to_char = byte_level_alphabet()
        for batch in batches:
            n_pieces = [
                (
                    1
                    if text in specials
                    else len(
                        tokenize(
                            text.encode().decode("latin-1").translate(byte_to_char)
                        )
                    )
                )
                for text in batch["pre_token"].to_numpy(False)
            ]
            yield batch.append_column("n_pieces", pa.array(n_pieces, pa.int32()))

    partial_counts = texts.mapInArrow(
        count_occurrences, "pre_token STRING, occurrences LONG"
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return total_counts.mapInArrow(
        count_pieces, "pre_token STRING, occurrences LONG, n_pieces INT"
    )


def _select_most_frequent(piece_counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent rows, using a log-scale histogram to avoid a sort."""
    bucket = F.floor(16 * F.log2("occurrences"))
    histogram = sorted(piece_counts.groupBy(bucket).count().collect(), reverse=True)
    cutoff = np.searchsorted(
        np.cumsum([n_rows for _, n_rows in histogram]), limit, side="right"
    )
    return (
        piece_counts.filter(bucket > histogram[cutoff][0])
        if cutoff < len(histogram)
        else piece_counts
    )


def _count_pre_tokens(
    batches: Iterator[pa.RecordBatch], specials: list[str], head: pa.Table
) -> Iterator[pa.RecordBatch]:
    """For each document, yield one row whose ``amount`` is the token subtotal for the pre-tokens in the ``head`` lookup
    table, plus one row per remaining pre-token whose ``amount`` is its frequency."""
    pre_tokenizer = PreTokenizer(specials)
    for chunk in _split_batches(batches):
        tokens = pre_tokenizer.split(chunk["text"])
        packed_keys, frequencies = np.unique(
            offsets_to_group_ids(tokens.offsets) << 32 | tokens.codes,
            return_counts=True,
        )
        row_indexes = packed_keys >> 32
        codes = packed_keys & 0xFFFFFFFF
        head_indexes = pc.index_in(
            tokens.vocabulary, head["pre_token"].cast(pa.string())
        )
        n_pieces = head["n_pieces"].take(head_indexes).fill_null(0).to_numpy()[codes]
        is_rare = n_pieces == 0
        yield _build_record_batch(
            chunk,
            np.arange(len(chunk)),
            n_bytes=pc.binary_length(chunk["text"]).cast(pa.int64()),
            pre_token=pa.nulls(len(chunk), pa.string()),
            amount=np.bincount(row_indexes, frequencies * n_pieces, len(chunk)).astype(
                np.int64
            ),
        )
        yield _build_record_batch(
            chunk,
            row_indexes[is_rare],
            n_bytes=pa.nulls(is_rare.sum(), pa.int64()),
            pre_token=tokens.vocabulary.take(codes[is_rare]),
            amount=frequencies[is_rare],
        )


def _build_record_batch(
    chunk: pa.RecordBatch, row_indexes: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": chunk["id"].take(row_indexes),
            "key": chunk["key"].take(row_indexes),
            **columns,
        }
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_SIZE
            )
        )
