"""Tests that SimHash clusters match a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.comparison import assert_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import collect_dicts, make_document, generate_text
from tillflow.llm.queries import near_duplicates
from tillflow.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    compute_simhash,
    cluster_fingerprints,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    groups = []
    for value in set(fingerprints):
        linked = [
            group
            for group in groups
            if any((value ^ v).bit_count() <= 4 for v in group)
        ]
        groups = [group for group in groups if group not in linked] + [
            {value}.union(*linked)
        ]
    return groups


def flip_random_bits(value, num_bits, rng, among=63):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


def documents_with_near_copies():
    rng = random.Random(0)
    texts = [generate_text(n, 80) for n in range(40)] + ["A b", "a\tB", "É", "é"]
    for cluster_id in range(4):
        words = generate_text(f"family {cluster_id}", 500).split()
        for _ in range(15):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    texts += [texts[-1].upper()] * 50
    rng.shuffle(texts)
    return [
        make_document(*pair) for pair in enumerate(texts)
    ] + corpus.edge_case_documents()


@pytest.mark.parametrize("words", [16_386, 16_387, 16_388, 70_000])
def test_simhash_includes_every_shingle_of_long_text(words):
    for text in (generate_text(words, words), "same " * words):
        assert compute_simhash(text.encode()) % 2**64 == reference_fingerprint(text)


def test_connected_components_match_pairwise_comparison(
    spark, tmp_path, executors_keep_dying
):
    rows = documents_with_near_copies()
    fingerprints = [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    groups = reference_groups(value for _, value in fingerprints)
    assert max(map(len, groups)) > 5

    expected = []
    for group in groups:
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members]
    assert_rows(near_duplicates(spark, corpus.write_table(tmp_path, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark, nothing_fits_broadcast):
    rows = documents_with_near_copies()
    deduplicated = collect_dicts(
        drop_near_duplicates(corpus.create_dataframe(spark, rows))
    )

    fingerprints = {
        text: reference_fingerprint(text) for text in {row["text"] for row in rows}
    }
    for group in reference_groups(fingerprints.values()):
        ids = {row["doc_id"] for row in rows if fingerprints[row["text"]] in group} - {
            None
        }
        retained_ids = [
            row["doc_id"] for row in deduplicated if fingerprints[row["text"]] in group
        ]
        assert retained_ids == [min(ids, default=None)]
    corpus.assert_extra_columns_preserved(deduplicated)


def test_splitting_skewed_buckets_preserves_components(spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(63) for _ in range(3)]
    values = {
        flip_random_bits(rng.choice(centres), rng.randrange(12), rng, among=24)
        for _ in range(900)
    }
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": list(values)}))

    components = defaultdict(set)
    for vertex, component in collect_rows(
        cluster_fingerprints(fingerprints_df, slice_size=4)
    ):
        components[component].add(vertex)
    expected = [group for group in reference_groups(values) if len(group) > 1]
    assert Counter(map(frozenset, components.values())) == Counter(
        map(frozenset, expected)
    )


@pytest.mark.parametrize("corpus_size", [0, 10**5, 10**8, 10**11])
@pytest.mark.parametrize("distance", [0, 4, 7])
def test_fingerprints_within_hamming_distance_share_a_bucket(corpus_size, distance):
    rng = random.Random(0)
    masks = bucket_masks(corpus_size, distance)
    for _ in range(2000):
        differing_bits = flip_random_bits(0, distance, rng, among=64)
        assert any(differing_bits & mask == 0 for mask in masks)
