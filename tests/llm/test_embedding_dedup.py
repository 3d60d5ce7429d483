import math

import numpy as np
import pytest

from milepost.llm import embedding_dedup, plans
from milepost.llm.embedding_dedup import find_near_duplicate_vectors
from milepost.llm.quantiser import MAX_TABLES, fit_quantiser, fit_itq_rotation
from tests.llm.support import find_connected_components, write_corpus
from tests.support import assert_same_rows, collect_sorted, create_df


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_similar_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_near_duplicate_search(spark, vectors, **options):
    embeddings_df = create_df(
        spark, "vec_id LONG, embedding ARRAY<DOUBLE>", enumerate(vectors.tolist())
    )
    return collect_sorted(find_near_duplicate_vectors(embeddings_df, **options))


def brute_force_near_duplicates(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(row.sum()) - 1, component_ids[vec_id])
        for vec_id, row in enumerate(adjacency)
    ]


def test_itq_rotation_balances_bits_and_outperforms_random_rotations():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 16)) * np.geomspace(1, 0.05, 16)
    rotation = fit_itq_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05
    stddevs = (points @ rotation).std(axis=0)
    assert stddevs.max() < 1.3 * stddevs.min()
    random_rotations = [np.linalg.qr(rng.normal(size=(16, 16)))[0] for _ in range(20)]
    assert np.abs(points @ rotation).sum() > max(
        np.abs(points @ baseline).sum() for baseline in random_rotations
    )


def test_larger_index_uses_longer_keys_and_more_tables():
    sample = normalize_vectors(np.random.default_rng(2).normal(size=(500, 64)))
    small, large = (
        fit_quantiser(sample, num_vectors, 0.95, 0.98) for num_vectors in (10**3, 10**9)
    )
    assert (
        small.key_bits < large.key_bits
        and small.tables < large.tables
        and 10**9 / 2**large.key_bits < 500
    )


@pytest.mark.parametrize(("dimensions", "common_part"), [(64, 0), (200, 1.5)])
def test_finds_pairs_just_above_threshold_and_none_below(
    spark, dimensions, common_part
):
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.normal(size=(1500, dimensions)) + common_part)
    above_threshold = generate_similar_vectors(vectors[:1000], 0.950001, rng)
    below_threshold = generate_similar_vectors(vectors[1000:], 0.949999, rng)
    rows = run_near_duplicate_search(
        spark, np.vstack([vectors, above_threshold, below_threshold])
    )
    assert (
        np.mean([row.component_id == row.vec_id - 1500 for row in rows[1500:2500]])
        >= 0.95
    )
    assert (
        not any(row.n_links for row in rows[2500:])
        and max(row.n_links for row in rows) == 1
    )


@pytest.mark.parametrize("cores", [0, 256])
def test_near_and_exact_duplicate_cluster_matches_brute_force_with_small_tiles(
    strained_spark, monkeypatch, cores
):
    monkeypatch.setattr("milepost.llm.cores.MAX_CORES", cores)
    rng = np.random.default_rng(4)
    centre = np.repeat(normalize_vectors(rng.normal(size=(1, 64))), 30, axis=0)
    cluster = np.vstack(
        [
            generate_similar_vectors(centre, cosine, rng)
            for cosine in (0.9999, 0.999, 0.99, 0.985)
        ]
    )
    vectors = np.vstack(
        [
            normalize_vectors(rng.normal(size=(300, 64))),
            cluster,
            cluster[:10],
            3 * cluster[:5],
            cluster[[0] * 100],
        ]
    )
    assert run_near_duplicate_search(
        strained_spark, vectors, block_rows=40, recall=0.999
    ) == brute_force_near_duplicates(vectors)


def test_counts_large_dense_cluster_without_pairwise_block_comparison(
    spark, monkeypatch
):
    tile_row_counts = []
    original_search = embedding_dedup._search
    monkeypatch.setattr(
        embedding_dedup,
        "_search",
        lambda *args: tile_row_counts.append(args[0].count()) or original_search(*args),
    )
    rng = np.random.default_rng(6)
    base_vectors = normalize_vectors(rng.normal(size=(200, 64)))
    rows = run_near_duplicate_search(
        spark,
        np.vstack(
            [
                base_vectors,
                generate_similar_vectors(base_vectors[[0] * 5000], 0.995, rng),
            ]
        ),
        block_rows=50,
    )
    assert set(row[1:] for row in rows[200:]) == {(5000, 0)} and not any(
        row.n_links for row in rows[1:200]
    )
    assert tile_row_counts[0] < 2 * MAX_TABLES * len(rows)


def test_transitive_matches_form_one_component_in_low_dimensions(spark):
    angles = np.radians([30, 0, 15, 45, 60, 120])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert run_near_duplicate_search(spark, vectors) == brute_force_near_duplicates(
        vectors
    )


def test_invalid_vectors_match_nothing_and_edge_case_rows_are_handled(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, "x") for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], "x"),
        (20, [1.0, 2.0], "x"),
        (None, [1e300, 2e300], "x"),
        (21, [1e-310, 2e-310], "x"),
    ]
    rows += [
        (22, [1.0, 2.0, 0.0], "x"),
        (23, [1.0, 2.0, 0.001], "x"),
        (None, [-5.0, 1.0], None),
    ]
    actual = find_near_duplicate_vectors(
        create_df(spark, "vec_id LONG, embedding ARRAY<DOUBLE>, node STRING", rows)
    ).collect()
    expected = [
        (20, 3, 20),
        (20, 3, 20),
        (None, 3, 20),
        (21, 3, 20),
        (22, 1, 22),
        (23, 1, 22),
        (None, 0, None),
    ]
    assert_same_rows(
        actual,
        [(vec_id, 0, vec_id) for vec_id in range(len(invalid_vectors))] + expected,
    )


def test_plan_keeps_smallest_id_per_component(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = normalize_vectors(rng.normal(size=(400, 64)))
    vectors = np.vstack(
        [vectors, generate_similar_vectors(vectors[:50], 0.995, rng), vectors[25:75]]
    ).astype(np.float32)
    data_dir = write_corpus(
        tmp_path, embeddings=[(*row, row[0] % 3) for row in enumerate(vectors.tolist())]
    )
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_near_duplicates(vectors.astype(np.float64))
    ]
    assert collect_sorted(plans.embedding_groups(spark, data_dir)) == expected
