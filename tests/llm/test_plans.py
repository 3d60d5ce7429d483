"""Tests for behaviour shared by all plans, stages and operators."""

import re

import pytest
from pyspark.sql import functions as F

from milepost.llm import plans, stages
from milepost.llm.__main__ import main
from milepost.llm.language import fit_language_model, identify_languages
from milepost.llm.licenses import scan_licenses
from milepost.llm.piece_codec import round_trip
from milepost.llm.piece_model import load_piece_model
from milepost.llm.pii import pseudonymise
from milepost.llm.sampling import bounded_sample
from milepost.llm.secret_scan import find_secrets
from milepost.llm.simhash import with_fingerprints
from milepost.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted, create_df

EXPECTED_SCHEMAS = {
    plans.sentencepiece_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    plans.pii_pseudonyms: "text:string,n_pii:bigint,pii_kinds:string",
    plans.benchmark_contamination: "contaminated:boolean,n_overlaps:bigint,item_id:bigint",
    plans.simhash_groups: "fingerprint:string,component_id:bigint",
    plans.toxicity_scores: "held_out:boolean,score:double,predicted:int",
    plans.license_findings: (
        "n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,labels:string,score:double"
    ),
    plans.document_token_counts: "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    plans.embedding_groups: "n_links:bigint,component_id:bigint,kept:boolean",
    plans.document_languages: "held_out:boolean,lang_pred:string,score:double",
    plans.secret_findings: "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
}
FILTER_STAGES = [
    stages.remove_toxic,
    stages.remove_near_duplicates,
    stages.remove_contaminated,
    stages.replace_personal_data,
]
EDGE_CASE_IDS = [*range(len(EDGE_CASE_TEXTS)), 4, 4, 5, None, None]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[4],
        EDGE_CASE_TEXTS[4],
        "a reused id",
        "no id",
        None,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (doc_id, texts[i], ["aa", "bb", None][i % 3], None, None)
            for i, doc_id in enumerate(EDGE_CASE_IDS)
        ],
        labels=[
            (doc_id, None, [0, 0, 1, None][i % 4])
            for i, doc_id in enumerate(EDGE_CASE_IDS)
        ],
        benchmark=[(None, generate_text(1, 20)), (1, None), (1, "")],
        embeddings=[
            (vec_id, [[1.0, 2.0], None, [None]][i % 3], None)
            for i, vec_id in enumerate(EDGE_CASE_IDS)
        ],
    )


@pytest.mark.parametrize("job", plans.JOBS)
def test_plan_returns_expected_schema_and_no_rows_for_empty_tables(
    spark, empty_dir, job
):
    result = job(spark, empty_dir)
    assert re.match(
        f"struct<(doc|vec)_id:bigint,{EXPECTED_SCHEMAS[job]}",
        result.schema.simpleString(),
    )
    assert result.collect() == []


@pytest.mark.parametrize("job", plans.JOBS)
def test_plan_returns_one_row_per_edge_case_row(spark, odd_dir, job):
    assert_same_rows(
        [row[:1] for row in job(spark, odd_dir).collect()], list(zip(EDGE_CASE_IDS))
    )


def test_cli_writes_all_result_rows(spark, odd_dir, tmp_path):
    main(["license_findings", "--data", odd_dir, "--output", f"{tmp_path}/findings"])
    assert spark.read.parquet(f"{tmp_path}/findings").count() == len(EDGE_CASE_IDS)


@pytest.mark.parametrize("stage", FILTER_STAGES)
def test_stage_preserves_columns_and_clean_rows_despite_name_collisions(
    spark, odd_dir, stage
):
    colliding_columns = [
        "row",
        "key",
        "score",
        "offending",
        "node",
        "fingerprint",
        "contaminated",
        "pii_kinds",
        "label",
        "a.b",
    ]
    rows = [
        (100, "kalo mi", 7),
        (None, "nu pe", 5),
        (101, None, None),
        (102, "ra " * 900_000, 2_700_000),
    ]
    docs_df = create_df(spark, "doc_id LONG, text STRING, n_chars LONG", rows)
    docs_df = docs_df.withColumns({name: F.lit(name) for name in colliding_columns})
    result = stage(spark, docs_df, odd_dir)
    assert result.columns == docs_df.columns and collect_sorted(
        result
    ) == collect_sorted(docs_df)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: round_trip(
            df, load_piece_model(plans.resolve_tokenizer_path(plans.PIECE_MODEL))
        ),
        lambda df: pseudonymise(df, "test secret"),
        with_fingerprints,
        lambda df: score_toxicity(
            df, fit_toxicity(df, df.selectExpr("doc_id", "0 AS toxic"))
        ),
        scan_licenses,
        lambda df: identify_languages(
            df, fit_language_model(df.withColumn("lang", F.lit("aa")))
        ),
        find_secrets,
    ],
    ids=["pieces", "pii", "simhash", "toxicity", "licenses", "language", "secrets"],
)
def test_operator_overwrites_existing_output_columns_and_tolerates_invalid_utf8(
    spark, operator
):
    # The second text is deliberately invalid UTF-8.
    docs_df = create_documents_df(spark, ["kalo mi"], 1).union(
        spark.sql("SELECT 1L, CAST(X'61FF2062C3' AS STRING)")
    )
    baseline = operator(docs_df)
    extra_columns = [
        "value",
        "value",
        "a.`b",
        *(name.upper() for name in baseline.columns[2:]),
    ]
    result = operator(
        docs_df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))
    )
    assert sorted(result.columns) == sorted([*baseline.columns, *extra_columns[:3]])
    assert sorted(result.select("doc_id", *baseline.columns[2:]).collect()) == sorted(
        baseline.drop("text").collect()
    )


def test_sample_respects_limits_favours_rare_labels_and_is_independent_of_partitioning(
    spark,
):
    rows = [("common", f"text {i:05d}") for i in range(5000)] + [
        ("rare", "text of 10")
    ] * 3
    examples_df = create_df(
        spark, "label STRING, value STRING", [*rows, ("common", "x" * 5000)]
    )
    row_limited, repartitioned = (
        bounded_sample(examples_df.repartition(n), F.length("value"), 200, 10_000)
        for n in (1, 5)
    )
    byte_limited = bounded_sample(examples_df, F.length("value"), 10_000, 1_000)
    assert (
        row_limited == repartitioned
        and 50 < len(row_limited) <= 200
        and 20 < len(byte_limited) <= 100
    )
    assert row_limited["label"].to_pylist().count("rare") == 1
    assert {(row["label"], row["weight"]) for row in row_limited.to_pylist()} == {
        ("common", 50),
        ("rare", 1),
    }
