import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from milepost.limits import ROWS_PER_GROUP
from milepost.llm import plans
from milepost.llm.anchors import (
    build_hamming_edges,
    find_nearest_anchors,
    compute_syndromes,
)
from milepost.llm.components import assign_component_leaders
from milepost.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_values_by_doc_id,
    create_documents_df,
    find_connected_components,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted, create_df

UINT64_MASK = (1 << 64) - 1


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= distance
    ]


def generate_clustered_fingerprints(seed, clusters, size):
    """Generate fingerprints by random walks of 1-4 bit flips per step, so many pairs fall just either side of any threshold."""
    rng = random.Random(seed)
    fingerprints = {0, 1, 1 << 63, UINT64_MASK}
    for _ in range(clusters):
        walk = [rng.getrandbits(64)]
        for _ in range(size):
            walk.append(
                rng.choice(walk)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
        fingerprints.update(walk)
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of two",
        "a b a b a b a b c",
        generate_text(1, 5000),
    ]
    actual = get_values_by_doc_id(
        with_fingerprints(create_documents_df(spark, texts)), "fingerprint"
    )
    assert [value & UINT64_MASK for value in actual] == list(
        map(plain_fingerprint, texts)
    )


def test_fingerprint_includes_end_of_long_text():
    prefix = generate_text(1, 200_000).encode()
    assert (
        compute_fingerprint(prefix + b" x" * 300_000, 3)
        == compute_fingerprint(b"x x x", 3)
        != compute_fingerprint(prefix, 3)
    )


def test_every_word_is_within_one_bit_of_an_anchor():
    words = np.random.default_rng(1).integers(0, 1 << 64, 10_000, np.uint64)
    assert not compute_syndromes(find_nearest_anchors(words)).any()
    assert np.bitwise_count(words ^ find_nearest_anchors(words)).max() == 1


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_edge_components_match_brute_force(spark, distance):
    fingerprints = generate_clustered_fingerprints(distance, clusters=60, size=12)
    edges = build_hamming_edges(
        create_df(spark, "fingerprint LONG", zip(fingerprints)), distance
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark, capsys):
    session = spark.newSession()
    session.conf.set(ROWS_PER_GROUP, "150")
    fingerprints = generate_clustered_fingerprints(7, clusters=1, size=500)
    edges_df = build_hamming_edges(
        create_df(session, "fingerprint LONG", zip(fingerprints)), 2
    )
    edges_df.explain()
    assert "Union" in capsys.readouterr().out
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 2)
    )


def test_finds_components_exceeding_per_task_edge_limit(strained_spark):
    nodes = random.Random(3).sample(range(10_000), 330)
    edges = [
        *zip(nodes[:150], nodes[1:151], strict=True),
        *((nodes[200], leaf) for leaf in nodes[201:320]),
    ]
    result = assign_component_leaders(
        create_df(strained_spark, "node LONG", zip(nodes)).withColumn(
            "first", F.col("node")
        ),
        create_df(strained_spark, "source LONG, target LONG", edges).repartition(7),
    )
    assert dict(result.select("node", "leader").collect()) == find_connected_components(
        nodes, edges
    )


def test_groups_blank_texts_and_ignores_null_ids_when_choosing_component_id(spark):
    rows = [
        (5, None),
        (3, ""),
        (None, " \n"),
        (7, "one"),
        (7, "one"),
        (7, "two"),
        (None, "three"),
    ]
    groups_df = find_near_duplicate_groups(
        create_df(spark, "doc_id LONG, text STRING", rows)
    ).select("doc_id", "component_id")
    assert_same_rows(
        groups_df.collect(),
        [(5, 3), (3, 3), (None, 3), (7, 7), (7, 7), (7, 7), (None, None)],
    )


def test_deduplication_keeps_exactly_one_row_per_group(either_spark):
    long_text = generate_text(2, 4000)
    candidates = (
        f"{long_text} {generate_text(3, n_words)}" for n_words in range(10, 500, 10)
    )
    near_duplicate = next(
        text
        for text in candidates
        if (plain_fingerprint(long_text) ^ plain_fingerprint(text)).bit_count() == 2
    )
    expected = [
        (1, long_text, "a"),
        (2, "copied", "a"),
        (2, "same id", "a"),
        (None, "no id", "a"),
        (9, None, None),
    ]
    duplicates = [
        (4, near_duplicate, "a"),
        (2, "copied", "a"),
        (2, "copied", "b"),
        (None, "COPIED", "a"),
        (10, "", "a"),
    ]
    duplicates += [(doc_id, "copied", "a") for doc_id in range(100, 300)]
    deduplicated_df = drop_near_duplicates(
        create_df(
            either_spark, "doc_id LONG, text STRING, key STRING", duplicates + expected
        )
    )
    assert_same_rows(deduplicated_df.collect(), expected)


def test_plan_matches_brute_force(spark):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_sample_rows("documents")
    }
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2
    ]
    component_ids = find_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert collect_sorted(plans.simhash_groups(spark, get_sample_dir())) == expected
