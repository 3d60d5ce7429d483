"""Detect benchmark contamination in training documents, tolerating word substitutions.

Documents and benchmark items are hashed with spaced seeds and joined on the seed hash. Each hit gives a candidate
alignment of an item with a document, which is verified by comparing the surrounding words. With the default seeds, the
result is exactly the pairs that match on ten of thirteen consecutive words, or on all words of an eight- or nine-word
item, ignoring case and punctuation. The tasks that scan the corpus emit only the excerpts around the hits.

Texts and items that are null, empty or under eight words never match; long ones are not truncated. Items with the same
words are deduplicated, keeping the smallest id. Duplicate documents and null ids are reported like any others, and
columns other than ids and texts are ignored. An empty corpus returns no rows, and an empty benchmark flags nothing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    sizes_to_offsets,
    records,
    spread,
)
from milepost.llm.batches import annotate
from milepost.llm.columns import row_key, text_or_empty, with_struct_fields
from milepost.llm.seeds import SeedFamily, SeedFilter
from milepost.llm.tokens import (
    CharClasses,
    SubstringHasher,
    prose_class,
    tokenize_prose,
)
from milepost.llm.verdicts import join_verdicts
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize

_EXCERPTS_SCHEMA = "excerpts ARRAY<STRUCT<start: INT, words: ARRAY<LONG>, hits: ARRAY<STRUCT<seed: LONG, at: INT>>>>"


class Benchmark:
    """A seed index over the ``items`` (``item_id``, ``text``) of a test set of any size, used to search corpora.

    The seeds stay in a table. Tasks receive only a membership filter of at most ``filter_bytes``.
    """

    def __init__(
        self,
        items: DataFrame,
        family: SeedFamily = SeedFamily(),
        filter_bytes: int = 32 << 20,
    ):
        self._family = family
        hashed = _with_excerpts(
            items.select("item_id", "text"), family, None
        ).selectExpr("item_id", "inline(excerpts)")
        deduped = hashed.groupBy("words").agg(
            F.min("item_id").alias("item_id"), F.first("hits").alias("hits")
        )
        self._items = materialize(deduped.withColumn("item", F.xxhash64("words")))
        self._seeds = self._items.selectExpr("item", "inline(hits)").withColumnRenamed(
            "at", "item_at"
        )
        self._filter = SeedFilter.of(self._seeds, filter_bytes)

    def overlaps(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per document passage and matching item: the document id, ``item_id``, the number of
        ``matched_words``, and the zero-based document positions of the match's ``first_word`` and ``last_word``.
        """
        matches = self._verified(self._scan(docs, id_column, text_column))
        return matches.select(
            F.col("key.id").alias(id_column),
            "item_id",
            "first_word",
            "last_word",
            "matched_words",
        )

    def report(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per document with ``contaminated``, ``n_overlaps``, and the ``overlaps`` columns of the overlap
        with the most matched words. Ties are broken by smallest item id, then by earliest passage.
        """
        scanned = self._scan(docs, id_column, text_column)
        sort_key = F.expr(
            "struct(-matched_words AS rank, item_id, first_word, last_word, matched_words)"
        )
        summary = (
            self._verified(scanned)
            .groupBy("key")
            .agg(F.count("*").alias("n"), F.min(sort_key).alias("best"))
        )
        return join_verdicts(scanned.select("key"), materialize(summary)).select(
            F.col("key.id").alias(id_column),
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_overlaps"),
            *(
                f"best.{name}"
                for name in ("item_id", "first_word", "last_word", "matched_words")
            ),
        )

    def drop_contaminated(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Drop the rows that overlap any benchmark item and return the rest unchanged."""
        matches = self._verified(self._scan(docs, id_column, text_column))
        contaminated = materialize(
            matches.select("key", F.lit(True).alias("contaminated")).distinct()
        )
        keyed_docs = docs.select(
            row_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
        )
        return (
            join_verdicts(keyed_docs, contaminated)
            .filter("contaminated IS NULL")
            .select("row.*")
        )

    def _scan(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        texts = docs.select(
            row_key(id_column, text_column).alias("key"),
            F.col(text_column).alias("text"),
        )
        return materialize(
            _with_excerpts(texts, self._family, self._filter).drop("text")
        )

    def _verified(self, scanned: DataFrame) -> DataFrame:
        excerpts = scanned.selectExpr("key", "inline(excerpts)")
        hits = join_lookup(
            excerpts.selectExpr("key", "start", "inline(hits)"), self._seeds, ["seed"]
        )
        # Repetitive texts produce many hits, but distinct shifts are bounded by the excerpt length plus the item length.
        shifts = hits.selectExpr(
            "key", "start", "item", "at - item_at AS shift"
        ).distinct()
        alignments = shifts.groupBy("key", "start", "item").agg(
            F.collect_list("shift").alias("shifts")
        )
        passages = excerpts.select("key", "start", "words").dropDuplicates(
            ["key", "start"]
        )
        items = self._items.select(
            "item", "item_id", F.col("words").alias("item_words")
        )
        candidate_pairs = join_lookup(
            alignments.join(passages, ["key", "start"]), items, ["item"]
        )
        return (
            with_struct_fields(
                candidate_pairs,
                F.struct(_overlapping_positions(self._family).alias("agreeing")),
            )
            .filter("size(agreeing) > 0")
            .selectExpr(
                "key",
                "item_id",
                "start + array_min(agreeing) AS first_word",
                "start + array_max(agreeing) AS last_word",
                "size(agreeing) AS matched_words",
            )
        )


def _with_excerpts(
    texts: DataFrame, family: SeedFamily, seed_filter: SeedFilter | None
) -> DataFrame:
    def make_extractor():
        classes = CharClasses(prose_class)
        return lambda batch: [_extract_excerpts(batch, classes, family, seed_filter)]

    return annotate(texts, text_or_empty("text"), make_extractor, _EXCERPTS_SCHEMA)


def _extract_excerpts(
    texts: pa.Array,
    classes: CharClasses,
    family: SeedFamily,
    seed_filter: SeedFilter | None,
) -> pa.Array:
    """Return, for each text, the spans of word hashes within one window of a seed hit, along with those hits.

    A hit is a seed that passes ``seed_filter``. Without a filter every seed is a hit, so the whole text is one excerpt.
    """
    data, text_offsets = to_byte_buffer(texts)
    tokens = tokenize_prose(data, text_offsets, classes.of(data))
    word_hashes = SubstringHasher(tokens.vocabulary).word_hashes()[tokens.codes]
    positions, seeds = map(
        np.concatenate,
        zip(
            *_find_seed_hits(word_hashes, tokens.offsets, family, seed_filter),
            strict=True,
        ),
    )
    order = np.argsort(positions, kind="stable")
    positions, seeds = positions[order], seeds[order]

    text_ids = np.searchsorted(tokens.offsets, positions, "right") - 1
    window_starts = np.maximum(positions - family.window, tokens.offsets[text_ids])
    window_stops = np.minimum(positions + family.window, tokens.offsets[text_ids + 1])
    first_hits = np.flatnonzero(window_starts >= np.append(0, window_stops)[:-1])
    hit_offsets = np.append(first_hits, len(positions))
    starts = window_starts[first_hits]
    stops = window_stops[hit_offsets[1:] - 1]
    hits = records(
        seed=seeds.view(np.int64),
        at=positions - np.repeat(starts, np.diff(hit_offsets)),
    )
    excerpts = records(
        start=starts - tokens.offsets[text_ids[first_hits]],
        words=to_list_array(
            word_hashes[spread(starts, stops)[1]].view(np.int64),
            sizes_to_offsets(stops - starts),
        ),
        hits=to_list_array(hits, hit_offsets),
    )
    return to_list_array(excerpts, np.searchsorted(starts, tokens.offsets))


def _find_seed_hits(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    family: SeedFamily,
    seed_filter: SeedFilter | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for length, seeds in family.seeds(word_hashes):
        positions = seed_filter.passing(seeds) if seed_filter else np.arange(len(seeds))
        within_text = (
            positions + length <= offsets[np.searchsorted(offsets, positions, "right")]
        )
        yield positions[within_text], seeds[positions[within_text]]


def _overlapping_positions(family: SeedFamily) -> Column:
    """Return the positions in ``words`` that match ``item_words`` under any of the ``shifts``."""

    @F.arrow_udf("array<int>")
    def find_matching_positions(
        texts: pa.Array, items: pa.Array, shifts: pa.Array
    ) -> pa.Array:
        positions = [
            np.unique(
                np.concatenate(
                    [family.agreeing(text, item, shift) for shift in row_shifts]
                )
            ).astype(np.int32)
            for text, item, row_shifts in zip(
                *(column.to_numpy(False) for column in (texts, items, shifts)),
                strict=True,
            )
        ]
        return pa.array(positions, pa.list_(pa.int32()))

    return find_matching_positions("words", "item_words", "shifts")
