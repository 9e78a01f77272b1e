"""Test SimHash grouping against a bit-by-bit reference fingerprint and brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiffin.llm import queries
from tiffin.llm.gray_index import bucket_masks, find_spanning_edges
from tiffin.llm.simhash import drop_near_duplicates, simhash_groups


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in components[source]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_components(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def brute_force_dedup(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = near_duplicate_components([value for _, value in fingerprints])
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def make_near_duplicate_chain():
    """Yield documents that each differ from the previous by one word, so the first and last match only transitively."""
    words = generate_text(1, 500).split(" ")
    for doc_id in range(40):
        words[doc_id * 11] = f"edit{doc_id}"
        yield doc_id, " ".join(words)


def test_groups_match_brute_force_on_edge_cases_and_chains(spark):
    rows = [*make_near_duplicate_chain(), (77, "two WORDS"), *make_edge_case_rows()]
    groups = simhash_groups(create_df(spark, rows), page_size=16).collect()
    assert Counter(
        (i, value % 2**64, min_id) for i, value, min_id in groups
    ) == Counter(brute_force_dedup(rows))


@pytest.mark.parametrize(
    ("page_size", "count", "distance"),
    [(5, 1, 4), (64, 10**7, 4), (4096, 1, 9), (8, 1, 0)],
)
def test_index_components_match_pairwise_comparison(spark, page_size, count, distance):
    rng = random.Random(page_size)

    def random_bitmask(positions, num_bits):
        return sum(1 << bit for bit in rng.sample(positions, num_bits))

    values = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(300):
        values.add(
            rng.choice(sorted(values)) ^ random_bitmask(range(64), rng.randint(3, 6))
        )
    skewed_bucket = {
        random_bitmask([bit for bit in range(25) if bit % 5], 8) for _ in range(150)
    }
    signed = [value - 2**63 for value in values | skewed_bucket]
    edges_df = find_spanning_edges(
        create_df(spark, list(zip(signed)), "fingerprint BIGINT"),
        count,
        distance,
        page_size,
    )
    assert reference_components(
        signed, edges_df.collect()
    ) == near_duplicate_components(signed, distance)


@pytest.mark.parametrize("count", [0, 10**6, 10**8, 10**10, 10**12])
def test_fingerprints_differing_by_four_bits_share_a_bucket(count):
    masks = bucket_masks(count, 4)
    rng = random.Random(count)
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & difference == 0 for mask in masks)


def test_keeps_only_lowest_doc_id_per_group(spark):
    rows = [*make_near_duplicate_chain(), *make_edge_case_rows()]
    deduplicated = drop_near_duplicates(create_df(spark, rows)).collect()
    members = brute_force_dedup(rows)
    components = near_duplicate_components([value for _, value, _ in members])
    min_ids = {components[value]: min_id for _, value, min_id in members}
    assert Counter(row.doc_id for row in deduplicated) == Counter(min_ids.values())
    assert set(map(tuple, deduplicated)) <= set(rows)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = brute_force_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = queries.simhash_near_dedup(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, f"{value:016x}", min_id) for i, value, min_id in rows
    )
