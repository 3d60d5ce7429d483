"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle size is a single
shingle. Null, empty and blank texts have fingerprint zero and are grouped like any other. Tied bit votes resolve
to 0. Texts are never truncated, and columns other than the id and the text do not affect grouping.
Empty input returns an empty DataFrame.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from milepost.llm.anchors import build_hamming_edges
from milepost.llm.batches import annotate
from milepost.llm.columns import row_key, text_or_empty
from milepost.llm.components import assign_component_leaders
from milepost.llm.verdicts import join_verdicts
from milepost.operators.joins import salted_join
from milepost.sources.scratch import materialize

SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array):
        return [
            [
                compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return annotate(
        docs, text_or_empty(text_column), lambda: fingerprint_batch, "fingerprint LONG"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component. Edges link
    fingerprints within Hamming distance ``max_distance``. Duplicate rows are preserved; a component with only null ids
    has a null id."""
    fingerprints, components = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return salted_join(
        fingerprints, components.select("node", "leader"), ["node"]
    ).select(
        F.col("key.id").alias(id_column),
        F.col("node").alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group, the one with the lowest id. Nulls sort last; ties are broken by content."""
    fingerprints, components = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_column, text_column
    )
    with_leaders = salted_join(
        fingerprints.groupBy("key", "node").count(),
        components.select("node", "leader"),
        ["node"],
    )
    # Most rows pass through unchanged. Only rows to drop and leaders with a duplicate key need a verdict.
    verdicts = materialize(
        with_leaders.filter("key != leader OR count > 1").selectExpr(
            "key", "key = leader AS leads"
        )
    )
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )
    with_verdicts = join_verdicts(keyed_docs, verdicts)
    deduped = with_verdicts.filter("leads IS NULL").select("row")
    if not verdicts.filter("leads").isEmpty():
        deduped = deduped.union(
            with_verdicts.filter("leads")
            .groupBy("key")
            .agg(F.min_by("row", F.to_json("row")))
            .drop("key")
        )
    return deduped.select("row.*")


def _group_by_fingerprint(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``key`` and fingerprint (``node``) per row, and the ``first`` key and ``leader`` per fingerprint."""
    texts = docs.select(
        row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text")
    )
    fingerprints = materialize(
        with_fingerprints(texts, shingle_words).select(
            "key", F.col("fingerprint").alias("node")
        )
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("key").alias("first")))
    edges = build_hamming_edges(
        nodes.select(F.col("node").alias("fingerprint")), max_distance
    )
    return fingerprints, assign_component_leaders(nodes, edges)
