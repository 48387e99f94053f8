"""Test that fingerprints reflect text similarity and that both Hamming searches match brute force exactly."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import fingerprints, near_duplicates
from riskloom.llm.components import EDGE_SCHEMA, find_connected_components
from riskloom.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import LONG_TEXT, collect_by_id, documents, prose, count_rows_by


def make_clustered_fingerprints(n_bits: int, n_flips: int) -> dict[int, int]:
    """Generate fingerprints keyed by random IDs: a dense cluster, many duplicates, a neighbour chain and outliers."""
    rng = Random(n_bits)

    def flip_bits(value: int, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(n_bits), count))

    centre = rng.getrandbits(n_bits)
    chain = [rng.getrandbits(n_bits)]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], rng.choice([n_flips] * 9 + [n_flips + 1])))
    values = [flip_bits(centre, rng.randint(0, n_flips + 2)) for _ in range(200)]
    values += (
        [0] * 150
        + [1, 2**n_bits - 1]
        + chain
        + [rng.getrandbits(n_bits) for _ in range(50)]
    )
    return dict(zip(rng.sample(range(-100, 5000), len(values)), values))


def test_similarity_decreases_as_more_words_are_replaced(spark):
    words = prose(400, 3).split()
    replacements = prose(400, 4).split()
    texts = {
        n: " ".join(words[: 400 - n] + replacements[:n]) for n in (0, 4, 150, 400)
    } | {-1: "\n ".join(words).upper()}
    original = fingerprints.fingerprint(lit(texts[0]))
    similarity = fingerprints.hamming_similarity(
        original, fingerprints.fingerprint(col("text"))
    )
    scores = dict(documents(spark, texts).select("doc_id", similarity).collect())
    assert (
        scores[0] == scores[-1] == 1
        and scores[4] > 0.9 > scores[150] > 0.65 > scores[400]
    )


@pytest.mark.parametrize(("radius", "segment_rows"), [(6, 4096), (12, 16), (0, 16)])
def test_block_tables_find_every_pair_within_the_radius_once(
    spark, radius, segment_rows
):
    hashes = make_clustered_fingerprints(128, max(radius, 1))
    fingerprints_df = create_local_df(
        spark,
        [(n, f"{value:032x}") for n, value in hashes.items()],
        "doc_id long, fingerprint string",
    )
    min_id_by_hash = {
        value: doc_id for doc_id, value in sorted(hashes.items(), reverse=True)
    }
    pairs = brute_force.find_pairs_within_radius(
        {doc_id: value for value, doc_id in min_id_by_hash.items()}, radius
    )
    expected = [
        (left, right, (hashes[left] ^ hashes[right]).bit_count())
        for left, right in pairs
    ]
    assert (
        sorted(
            fingerprints.find_near_pairs(
                fingerprints_df, radius, segment_rows
            ).collect()
        )
        == expected
    )

    neighbours = {
        n: [
            other_id
            for other_id in hashes
            if (hashes[n] ^ hashes[other_id]).bit_count() <= radius
        ]
        for n in hashes
    }
    result_df = fingerprints.with_neighbours(
        fingerprints_df, radius, segment_rows
    ).select("doc_id", "n_near", "first_near_id")
    assert sorted(result_df.collect()) == sorted(
        (n, len(ids) - 1, min(ids)) for n, ids in neighbours.items()
    )


def test_larger_corpora_get_longer_keys():
    assert [
        len(fingerprints.plan_block_tables(6, n)) for n in (1000, 10**9, 10**11)
    ] == [7, 28, 84]


def test_fingerprints_handle_edge_case_rows(odd_docs, no_docs):
    def find_neighbours(docs):
        return fingerprints.with_neighbours(
            docs.withColumn("fingerprint", fingerprints.fingerprint(col("text")))
        )

    result_df = find_neighbours(odd_docs)
    rows = collect_by_id(result_df)
    assert count_rows_by(result_df, "doc_id", "text", "near", "size") == count_rows_by(
        odd_docs, "doc_id", "text", "near", "size"
    )
    assert {rows[n].fingerprint for n in (1, 2, 3)} == {"0" * 32}
    assert [(rows[n].n_near, rows[n].first_near_id) for n in (3, 6, 9, None)] == [
        (2, 1),
        (3, 4),
        (0, 9),
        (0, None),
    ]
    assert find_neighbours(no_docs).isEmpty()


@pytest.mark.parametrize("distance", range(8))
def test_covering_positions_include_a_set_disjoint_from_any_differing_bytes(distance):
    position_sets = near_duplicates.find_covering_positions(distance)
    assert all(
        any(set(differing).isdisjoint(positions) for positions in position_sets)
        for differing in combinations(range(8), distance)
    )
    assert distance != 3 or len(position_sets) == 14


@pytest.mark.parametrize(("distance", "segment_rows"), [(3, 4096), (3, 8), (5, 32)])
def test_groups_match_brute_force_connected_components(spark, distance, segment_rows):
    hashes = make_clustered_fingerprints(64, distance)
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in hashes.items()
    ]
    fingerprints_df = create_local_df(
        spark, signed_rows, "doc_id long, fingerprint long"
    )
    result_df = near_duplicates.group_fingerprints(
        fingerprints_df, distance, segment_rows
    ).select("doc_id", "component_id")
    assert dict(result_df.collect()) == brute_force.components(
        hashes, brute_force.find_pairs_within_radius(hashes, distance)
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = Random(1).sample(range(1000), 300)
    edges = [*zip(nodes[:100], nodes[1:101]), *zip(nodes[102:150], nodes[103:151])]
    edges += [(nodes[151], node) for node in nodes[152:]]
    result_df = find_connected_components(
        create_local_df(
            session, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
        )
    )
    expected = brute_force.components(nodes, edges)
    assert sorted(result_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_shingle_fingerprints_match_reference_simhash(spark):
    texts = [
        None,
        "",
        "one",
        "One  TWO",
        "a b c",
        "a b c d",
        "É é x\vy\fz İ",
        "la " * 50,
        LONG_TEXT,
        prose(99, 5),
    ]
    rows = collect_by_id(
        near_duplicates.find_near_duplicate_groups(documents(spark, enumerate(texts)))
    )
    expected = [f"{brute_force.shingle_simhash(text):016x}" for text in texts]
    assert [rows[n].fingerprint for n in range(len(texts))] == expected


def test_near_dedup_handles_edge_case_rows(odd_docs, no_docs):
    group_counts = count_rows_by(
        near_duplicates.find_near_duplicate_groups(odd_docs), "doc_id", "component_id"
    )
    single_row_keys = [(1, 1), (2, 1), (3, 1), (5, 4), (6, 4), (7, 7), (9, 9)]
    assert group_counts == dict.fromkeys(single_row_keys, 1) | {
        (4, 4): 2,
        (None, None): 2,
    }
    deduped_df = near_duplicates.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert count_rows_by(deduped_df, "doc_id") == {
        (1,): 1,
        (4,): 1,
        (7,): 1,
        (9,): 1,
        (None,): 2,
    }
    assert near_duplicates.drop_near_duplicates(no_docs).isEmpty()
