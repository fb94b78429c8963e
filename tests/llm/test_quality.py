import math
from collections import Counter

import numpy as np
import pytest

from reelstrata.llm import quality
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_signals_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        "<a> #b\n \n \n<a> #b\n<a> #b ",
    ]
    texts += [generate_text(seed, 90, 6) for seed in range(9)]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "measured", "n_words"
    )
    signals_df = quality.with_signals(docs)
    columns = (
        "measured",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_same_rows(
        signals_df.select(*columns),
        [("mine", *reference_signals(text)) for text in texts],
    )


def test_binomial_bounds_are_exact():
    for max_successes in (0, 3, 40):
        expected = sum(
            math.comb(40, k) * 0.1**k * 0.9 ** (40 - k)
            for k in range(max_successes + 1)
        )
        assert quality.binomial_cdf(max_successes, 40, 0.1) == pytest.approx(expected)
    assert quality.clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert quality.binomial_cdf(20_000, 10**6, 0.02) == pytest.approx(0.5, abs=0.01)


def test_risk_violation_rate_is_within_significance_level():
    rng = np.random.default_rng(1)
    num_bins = quality.GRID_STEPS + 1
    bad_counts = np.full(num_bins, 1000)
    cutoffs = [
        quality.choose_cutoff(
            rng.multinomial(300, [1 / num_bins] * num_bins), bad_counts, 0.2, 0.05
        )[0]
        for _ in range(400)
    ]
    true_risks = np.array(
        [(1 - cutoff) * quality.GRID_STEPS / num_bins for cutoff in cutoffs]
    )
    assert (true_risks > 0.2).mean() <= 0.05
    assert true_risks.mean() > 0.13


def test_cutoffs_are_calibrated_per_stratum(spark):
    def generate_noisy_text(seed, num_symbols):
        return generate_text(seed, 60).replace(" ", "#" * num_symbols + " ")

    # High-quality code has the same symbol count as low-quality prose.
    doc_specs = [
        (None, 0, 1, 300),
        (None, 2, 0, 30),
        ("code", 2, 1, 300),
        ("code", 9, 0, 30),
    ]
    doc_specs += [("few", 0, 1, 9), ("few", 9, 0, 9)]
    rows = [
        (lang, num_symbols, label)
        for lang, num_symbols, label, count in doc_specs
        for _ in range(count)
    ]
    doc_rows = [
        (doc_id, lang, generate_noisy_text(doc_id, num_symbols))
        for doc_id, (lang, num_symbols, _) in enumerate(rows)
    ]
    duplicate_rows = [row for row in doc_rows if row[1] == "few"] * 40
    docs = make_df(
        spark,
        "doc_id bigint, lang string, text string",
        [*doc_rows, *duplicate_rows, (None, None, None)],
    )
    labels = [(doc_id, label) for doc_id, (_, _, label) in enumerate(rows)] * 2 + [
        (None, 1),
        (0, None),
    ]
    signals_df = quality.with_signals(
        with_conflicting_columns(docs, "stratum", "cutoffs", "good", "kept")
    )

    cutoffs_df = quality.calibrate_cutoffs(
        signals_df, make_df(spark, LABELS_SCHEMA, labels)
    )
    assert_same_rows(
        cutoffs_df.filter("rule = 'symbols'").select("stratum", "n_good"),
        [(None, 300), ("code", 300)],
    )
    assert cutoffs_df.filter("risk_bound > 0.04 or stratum = 'few'").count() == 0
    actual = quality.apply_quality_rules(signals_df, cutoffs_df).collect()
    assert len(actual) == docs.count()
    assert {(row.stratum, row.cutoffs) for row in actual} == {("mine", "mine")}
    expected = {
        doc_id: label == 1 or lang == "few"
        for doc_id, (lang, _, label) in enumerate(rows)
    }
    assert {row.doc_id: row.kept for row in actual} == {**expected, None: False}


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 50)), (2, generate_text(2, 49))]]
)
def test_only_base_filter_applies_without_labels(spark, rows):
    signals_df = quality.with_signals(
        documents(spark, rows).selectExpr("*", "'en' as lang")
    )
    result_df = quality.apply_quality_rules(
        signals_df,
        quality.calibrate_cutoffs(signals_df, make_df(spark, LABELS_SCHEMA, [])),
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(1, True), (2, False)][: len(rows)]
    )
