"""Test SimHash fingerprints, covering masks and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    read_rows,
    table,
    with_extra_columns,
)
from tests.support import assert_rows, make_df, group_by_key, collect_rows
from tickloom.llm.components import connected_components
from tickloom.llm.queries import near_duplicates
from tickloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("0" + "".join(bits), 2)


def find_components(edges) -> set[frozenset]:
    components: dict[object, frozenset] = {}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, frozenset([left])) | components.get(
                right, frozenset([right])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_near_pairs(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = find_components(find_near_pairs(set(fingerprints), 2))
    labels = {
        fingerprint: min(component)
        for component in components
        for fingerprint in component
    }
    groups = group_by_key(
        zip(fingerprints, rows), lambda pair: labels.get(pair[0], pair[0])
    )
    return [
        (
            row[0],
            f"{fingerprint:016x}",
            min((r[0] for _, r in group if r[0] is not None), default=None),
        )
        for group in groups.values()
        for fingerprint, row in group
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, -(2**20), -32])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius, fixed):
    masks = covering_masks(fixed, radius)
    assert all(mask & fixed == fixed != mask for mask in masks)
    for bits in combinations([1 << i for i in range(64) if not fixed >> i & 1], radius):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("radius, bucket_limit", [(2, 1000), (2, 4), (3, 20)])
def test_fingerprint_components_match_brute_force_for_any_bucket_limit(
    spark, radius, bucket_limit
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    variants = {
        centre ^ sum(1 << i for i in rng.sample(range(34, 64), rng.randint(1, 6)))
        for centre in centres * 150
    }
    fingerprints = [variant - 2**63 for variant in variants]
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = collect_rows(link_fingerprints(fingerprints_df, radius, bucket_limit))
    assert find_components(edges) == find_components(
        find_near_pairs(fingerprints, radius)
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(-1, -i) for i in range(2, 500)]
        + [(999, 999)]
    )
    labels = collect_rows(
        connected_components(make_df(spark, edges * 2, "left bigint, right bigint"))
    )
    assert find_components(labels) == find_components(edges)
    assert len({label for _, label in labels}) == 3


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_duplicate_groups(read_rows(sample_dir, "documents"))
    assert len({row[2] for row in expected}) < len(expected)
    assert_rows(near_duplicates(spark, sample_dir), expected)


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text("drifting", 1500).split()
    rows = [
        make_document(37 * i % 120, " ".join(words[2 * i :][:1200])) for i in range(120)
    ]
    expected = brute_force_duplicate_groups(rows)
    assert 1 < len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2
    assert_rows(near_duplicate_groups(table(spark, "documents", rows)), expected)


def test_groups_match_brute_force_on_edge_cases_and_short_texts(spark):
    texts = ["One", "one", "a  B", "A\tb", "a b c", "a b c d", "É", "é", "x y z " * 50]
    rows = [*EDGE_CASE_DOCUMENTS, *(make_document(*row) for row in enumerate(texts))]
    actual_df = near_duplicate_groups(table(spark, "documents", rows))
    assert_rows(actual_df, brute_force_duplicate_groups(rows))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text("original", 3000)
    other = generate_text("other")
    retained_rows = [
        make_document(1, text),
        make_document(5, other),
        make_document(7, None),
        make_document(None, "alone"),
    ]
    duplicate_rows = [
        make_document(2, text + " more"),
        make_document(None, text),
        make_document(5, other),
        make_document(8, ""),
    ]
    actual_df = drop_near_duplicates(
        table(spark, "documents", duplicate_rows + retained_rows)
    )
    assert_rows(actual_df, with_extra_columns(retained_rows))
