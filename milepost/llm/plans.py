"""Predefined corpus jobs. Each takes ``(spark, data_dir)``, applies one operator to a whole table, and returns one row
per document or vector.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.decontamination import Benchmark
from milepost.llm.embedding_dedup import find_near_duplicate_vectors
from milepost.llm.language import fit_language_model, identify_languages
from milepost.llm.license_templates import BASE_PHRASES
from milepost.llm.licenses import scan_licenses
from milepost.llm.piece_codec import round_trip
from milepost.llm.piece_model import load_piece_model
from milepost.llm.pii import pseudonymise
from milepost.llm.secret_scan import RULE_KINDS, find_secrets
from milepost.llm.simhash import find_near_duplicate_groups
from milepost.llm.token_counts import count_tokens
from milepost.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

log = logging.getLogger(__name__)

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
TOXICITY_THRESHOLD = 0.5

SECRET_CONF_KEY = "spark.milepost.pseudonyms.secret"
# Anyone can reverse pseudonyms generated with this secret, so set your own for real data.
_DEMO_SECRET = "for trying things out"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``. Only the machine that submits the
    job reads the file."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def get_pseudonym_secret(spark: SparkSession) -> str:
    secret = spark.conf.get(SECRET_CONF_KEY, _DEMO_SECRET)
    if secret == _DEMO_SECRET:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    return secret


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels of four out of five folds, holding out the remaining fold for evaluation."""
    return fit_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(_assign_fold(5) != 0),
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    return round_trip(
        docs, load_piece_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for verifying another tokenizer's output."""
    return encode_with_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, plus the count and kinds of the replaced values."""
    pseudonymised_df = pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )
    return pseudonymised_df.select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_pii"),
        _concat_distinct("pii_kinds"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the position of the longest match."""
    return Benchmark(read_table(spark, data_dir, "benchmark")).report(
        read_table(spark, data_dir, "documents")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences; ``held_out`` flags ids excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_toxicity_model(docs, data_dir), TOXICITY_THRESHOLD
    ).select(
        "doc_id",
        _assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_spans(F.col("offending"), "start", "end").alias("offending"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, all its licence labels, and its highest template coverage."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "licenses", lambda finding: finding["template"] < len(BASE_PHRASES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["start"]).cast("long").alias("first_word"),
        F.array_max(base_findings["start"]).cast("long").alias("last_word"),
        _concat_distinct("base_labels", base_findings["label"]),
        _concat_distinct("labels", F.col("licenses.label")),
        F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("score"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's near-duplicate count and group; ``kept`` flags the minimum id in each group."""
    groups_df = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold
    )
    return groups_df.withColumns(
        {
            "component_id": F.col("component_id").cast("long"),
            "kept": F.expr("vec_id <=> component_id"),
        }
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; ``held_out`` flags the quarter of the ids excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(_assign_fold(4) != 2))
    )
    return predictions_df.select(
        "doc_id",
        _assign_fold(4).eqNullSafe(2).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, with_keywords: bool = True
) -> DataFrame:
    """Return counts and a digest of each document's rule-based findings, plus the spans of all likely secrets.

    A rule's span covers its whole match. If ``with_keywords`` is false, an assignment's span covers only its value.
    """
    secrets = F.col("secrets")
    rule_findings = F.filter(secrets, lambda finding: finding["kind"].isin(*RULE_KINDS))

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(secrets, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"), with_keywords=with_keywords
    ).select(
        "doc_id",
        *map(count_findings, RULE_KINDS),
        F.sha2(_format_spans(rule_findings, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(secrets, "kind", "start", "end").alias("spans"),
    )


JOBS = (
    sentencepiece_round_trip,
    pii_pseudonyms,
    benchmark_contamination,
    simhash_groups,
    toxicity_scores,
    license_findings,
    document_token_counts,
    embedding_groups,
    document_languages,
    secret_findings,
)


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. A null id gets a null fold, so it is neither trained on nor held out."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _concat_distinct(name: str, values: Column | None = None) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(name if values is None else values)), ","
    ).alias(name)


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
