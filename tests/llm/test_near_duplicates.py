import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelstrata.llm import near_duplicates
from reelstrata.llm.minhash import (
    NUM_BINS,
    choose_band_width,
    compute_shingle_sets,
    compute_signatures,
)
from reelstrata.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_shingles(text, size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_duplicate_groups(rows, shingle_size, threshold_pct):
    shingles = {doc_id: reference_shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and b not in groups[a]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_pct * len(shingles[a] | shingles[b])
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [
            f"e{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    texts = [
        " ".join(f"{n}.{word + shift}" for word in range(size))
        for n in range(60)
        for shift in (0, size // 4)
    ]
    signatures = compute_signatures(*compute_shingle_sets(pa.array(texts), 1))
    assert (signatures != np.iinfo(np.uint64).max).all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.03)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85])
def test_chooses_widest_band_within_false_negative_rate(similarity):
    width = choose_band_width(similarity, 1e-5)
    assert [
        (1 - similarity**bins) ** (NUM_BINS // bins) <= 1e-5
        for bins in (width, width + 1)
    ] == [True, False]


@pytest.mark.parametrize(
    ("size", "percent", "broadcast"), [(3, 85, "10m"), (5, 80, "-1")]
)
def test_duplicate_groups_match_all_pairs_reference(spark, size, percent, broadcast):
    rng, texts = random.Random(size), []
    for cluster_id in range(12):
        variants = [generate_text(cluster_id, 30 + 15 * cluster_id)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randint(0, 5))
            )
        texts += variants[cluster_id % 2 :]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        groups_df = find_near_duplicate_groups(
            documents(spark, rows), size, percent / 100
        )
        assert_same_rows(groups_df, reference_duplicate_groups(rows, size, percent))


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    rng = random.Random(0)
    base_text = generate_text(0, 150)
    rows = [
        (doc_id, apply_random_edits(base_text, rng, doc_id % 9))
        for doc_id in range(3000)
    ]
    assert (
        find_near_duplicate_groups(documents(spark, rows), 3, 0.85)
        .filter("component_id = 0")
        .count()
        > 1500
    )
    assert sum(pair_counts) < 12 * len(rows)


def test_groups_and_deduplicates_edge_case_rows(spark):
    words = generate_text(0, 22).split()
    # A Jaccard similarity of 17/20 exactly meets the 0.85 threshold; 16/19 falls below it.
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, " "),
        (22, "ONE"),
        (23, "two words"),
        (24, "two"),
    ]
    rows += [
        (30, " ".join(words)),
        (31, " ".join(words[:19])),
        (32, generate_text(1, 21)),
        (33, generate_text(1, 18)),
    ]
    id_edge_cases = [
        (3, "one"),
        (3, "unlike the other"),
        (None, "one"),
        (None, "nameless"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + id_edge_cases), "origin", "row", "turn", "kept", "node"
    )
    expected_groups = [
        *reference_duplicate_groups(rows, 3, 85),
        (3, 1, 3, True),
        (3, 1, 3, True),
    ]
    expected_groups += [(None, 1, 3, False), (None, 1, None, True)]
    assert_same_rows(find_near_duplicate_groups(docs, 3, 0.85), expected_groups)

    deduplicated_df = drop_near_duplicates(docs, 3, 0.85)
    assert deduplicated_df.columns == docs.columns
    expected_rows = [row for row in rows if row[0] not in (22, 23, 31)] + [
        id_edge_cases[1],
        id_edge_cases[3],
    ]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        expected_rows
    )
