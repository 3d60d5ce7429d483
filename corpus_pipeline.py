"""Prepare raw documents for LLM training: filter out toxic, near-duplicate and benchmark-contaminated documents,
pseudonymize PII, and tokenize the remaining text."""

from pyspark.sql import DataFrame, SparkSession

from milepost.llm import stages

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("simhash_near_dedup", stages.remove_near_duplicates),
    ("benchmark_decontamination", stages.remove_contaminated),
    ("pii", stages.replace_personal_data),
    ("sentencepiece", stages.tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``."""
    return stages.run_stages(spark, sf_dir, STAGES)
