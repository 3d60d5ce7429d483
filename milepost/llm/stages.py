"""Pipeline stages that wrap the operators. Each takes ``(spark, docs, data_dir)`` and returns the next stage's ``docs``.

Stages preserve their input columns, including extra ones, and return an empty DataFrame for empty input. Rows are not
dropped for having a null id or a null or empty text, except that deduplication treats all blank texts as one group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import plans
from milepost.llm.decontamination import Benchmark
from milepost.llm.pii import pseudonymise_column
from milepost.llm.simhash import drop_near_duplicates
from milepost.llm.toxicity import drop_toxic
from milepost.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents, then drop all documents it classifies as toxic."""
    return drop_toxic(
        docs, plans.train_toxicity_model(docs, data_dir), plans.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near or exact duplicates."""
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_DIFFERING_BITS)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return Benchmark(plans.read_table(spark, data_dir, "benchmark")).drop_contaminated(
        docs
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, adjusting ``n_chars`` when a replaced date has a different length."""
    length = F.zeroifnull(F.length("text"))
    return (
        docs.withColumn("n_chars", F.col("n_chars") - length)
        .withColumn(
            "text",
            pseudonymise_column(F.col("text"), plans.get_pseudonym_secret(spark))[
                "text"
            ],
        )
        .withColumn("n_chars", F.col("n_chars") + length)
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the input columns with each document's SentencePiece ``ids`` and digests of the ids and decoded text."""
    return plans.encode_with_digests(docs)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = plans.read_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
