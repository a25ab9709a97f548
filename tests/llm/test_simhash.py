from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from staymill.llm import queries
from staymill.llm.frames import stored
from staymill.llm.pigeonring import Ring, _bucket_entries, hamming_links
from staymill.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    CLASHING_COLUMNS,
    create_documents_df,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    spaced_words,
    read_table_rows,
    sliding_windows,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows


def bits_to_int64(bits) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def reference_fingerprint(text) -> int:
    words = spaced_words(lower_ascii(text))
    shingles = sliding_windows(words, min(3, len(words)))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return bits_to_int64(
        bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def groups_by_brute_force(fingerprints, max_distance=3) -> dict[int, frozenset]:
    values = np.array(list(fingerprints), np.int64)
    near_pairs = np.argwhere(
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return find_connected_components(fingerprints, values[near_pairs].tolist())


def expected_rows(documents) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    components = groups_by_brute_force(fingerprints)
    ids_by_component = {}
    for (doc_id, _), fingerprint in zip(documents, fingerprints):
        ids_by_component.setdefault(components[fingerprint], set()).add(doc_id)
    return [
        (
            doc[0],
            fingerprint,
            min(ids_by_component[components[fingerprint]] - {None}, default=None),
        )
        for doc, fingerprint in zip(documents, fingerprints)
    ]


@settings(deadline=None)
@given(st.sets(st.integers(0, 63), max_size=6), st.integers(0, 2))
def test_near_pair_has_viable_chain_and_shares_bucket_after_every_split(
    differing_bits, slack
):
    ring = Ring(len(differing_bits) + slack)
    difference = bits_to_int64(differing_bits)
    chain_masks = [ring.chain_masks(length + 1) for length in range(ring.n_segments)]
    start, *_ = ring.viable(
        np.full(ring.n_segments, difference), np.arange(ring.n_segments), chain_masks
    ).tolist()
    mask = int(chain_masks[0][start])
    for length in range(2, 12):
        mask, *_ = (
            refined_mask
            for refined_mask in ring.refine(start, mask, length)
            if not refined_mask & difference
        )


def test_chain_filter_prunes_candidates_that_pass_single_segment_filter():
    ring = Ring(3)
    differences = np.array(
        [
            bits_to_int64(bits)
            for bits in ([16, 32, 48], [16, 17], [16, 32, 33], [0], [48, 49, 50])
        ]
    )
    chain_masks = [ring.chain_masks(length) for length in (1, 2, 3)]
    assert ring.viable(differences, np.zeros(5, int), chain_masks[:1]).tolist() == [
        0,
        1,
        2,
        4,
    ]
    assert ring.viable(differences, np.zeros(5, int), chain_masks).tolist() == [0, 4]


def clustered_fingerprints(spark):
    rng = Random(0)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(30)]
    centres += centres[:1] * 15
    fingerprints = {
        centre ^ bits_to_int64(rng.sample(range(64), rng.randrange(6)))
        for centre in centres
        for _ in range(12)
    }
    return fingerprints, stored(
        spark.createDataFrame(list(zip(fingerprints)), "fingerprint long")
    )


@pytest.mark.parametrize("distance, bucket_size", [(3, 1000), (3, 40), (5, 70), (0, 1)])
def test_hamming_links_produce_same_components_as_brute_force(
    spark, distance, bucket_size
):
    fingerprints, fingerprints_df = clustered_fingerprints(spark)
    edges = hamming_links(fingerprints_df, distance, bucket_size=bucket_size).collect()
    assert find_connected_components(fingerprints, edges) == groups_by_brute_force(
        fingerprints, distance
    )


def test_buckets_do_not_exceed_size_limit(spark):
    entries_df = _bucket_entries(clustered_fingerprints(spark)[1], Ring(), 40)
    assert entries_df.groupBy("bucket").count().agg({"count": "max"}).first()[0] <= 40


def test_groups_and_deduplicates_edge_case_documents(spark):
    original = generate_text(20, 2000)
    documents = [
        *make_edge_case_documents(),
        (31, f"{original} more"),
        (30, original.upper()),
        (None, original),
    ]
    docs_df = add_clashing_columns(create_documents_df(spark, documents))
    assert_same_rows(find_near_duplicates(docs_df), expected_rows(documents))
    expected_docs = [
        documents[index] for index in (0, 3, 4, 5, 7, 8, 9, 10, 12, 13, 14, 16)
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df),
        ((*doc, *CLASHING_COLUMNS) for doc in expected_docs),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(create_documents_df(spark, [])).collect()
        == drop_near_duplicates(create_documents_df(spark, [])).collect()
        == []
    )


def test_query_agrees_with_brute_force(spark, medium_dir):
    expected = expected_rows(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    expected_hex = (
        (doc_id, f"{fingerprint % 2**64:016x}", component)
        for doc_id, fingerprint, component in expected
    )
    assert_same_rows(queries.simhash_dedup(spark, medium_dir), expected_hex)
