"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Each rule scores a text from 0 to 1 and rejects it above a cutoff. The candidate cutoffs are a fixed grid, so labelled
documents are a true holdout for all of them. For each stratum and rule, cutoffs are tested from loosest to strictest
with an exact binomial test until one fails (Learn then Test, Angelopoulos et al., 2021). Fixed-sequence testing needs
no multiple-testing correction within a rule, and a Bonferroni correction is applied across rules and strata.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from reelstrata.llm.arrays import (
    GOLDEN_GAMMA,
    find_hash_positions,
    spans_to_mask,
    is_run_start,
    rolling_hashes,
)
from reelstrata.llm.tasks import Columns, annotate, ship_package, unique_column_name
from reelstrata.llm.words import SPACE, Words
from reelstrata.operators.joins import lookup
from reelstrata.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
GRID_STEPS = 100

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_CUTOFFS_SCHEMA = "stratum string, rule string, cutoff double, n_good long, n_good_rejected long, risk_bound double"


@dataclass(frozen=True)
class Rule:
    """A quality rule. `score` maps the signals to [0, 1] (higher is worse); `risk` caps the false rejection rate."""

    name: str
    score: Callable[[], Column]
    risk: float


RULES = (
    Rule("symbols", lambda: try_divide("n_symbols", "word_chars"), 0.04),
    Rule("long_words", lambda: 1 - try_divide("n_words", "word_chars"), 0.02),
    Rule("repeated_lines", lambda: try_divide("n_dup_lines", "n_words"), 0.02),
    Rule("repeated_words", lambda: try_divide("n_repeat_words", "n_words"), 0.02),
)


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the quality signals used by the rules, computed on each full text. Words are split on ASCII whitespace.

    The signals are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in any trigram that occurs more than once in the text).
    `base_failed` flags texts with fewer than 50 words or with over half their words repeated. All counts are zero for
    a null or empty text. Rows are processed independently. Existing columns with these names are overwritten, and all
    others are preserved.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return annotate(docs, _compute_signals, _SIGNALS_SCHEMA, text).withColumn(
        "base_failed", base_failed
    )


def _compute_signals(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    data = np.frombuffer(words.data, np.uint8)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.text_offsets[:-1], dtype=np.int64)

    starts = words.window_starts(REPEAT_WINDOW)
    hashes = (
        rolling_hashes(words.hashes(), REPEAT_WINDOW)[starts]
        + words.owners[starts].view(np.uint64) * GOLDEN_GAMMA
    )
    sorted_hashes = np.sort(hashes)
    repeat_starts = starts[
        find_hash_positions(hashes, sorted_hashes[~is_run_start(sorted_hashes)])
    ]
    is_repeated = spans_to_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)
    )
    lines = (
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.fill_null("").cast(pa.binary()).to_pylist()
    )
    return {
        "n_words": words.counts,
        "word_chars": count_per_text((data != SPACE) & (data & 0xC0 != 0x80)),
        "n_symbols": count_per_text(
            np.frombuffer(words.data.translate(_IS_SYMBOL), bool)
        ),
        "n_dup_lines": [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        "n_repeat_words": np.bincount(words.owners[is_repeated], minlength=len(texts)),
    }


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Choose a cutoff per stratum and rule from `labels` (`doc_id`, and `quality`: 1 is good, 0 is bad).

    With the given confidence, simultaneously across all strata, no rule rejects more than a fraction `risk` of the
    good documents that pass the base check. The certified cutoff with the fewest misclassifications is selected, or
    the middle one if several tie. `risk_bound` is the exact upper confidence bound on its false rejection rate. Rules
    that cannot be certified or do not reduce errors are omitted.

    Labels with a null id or quality are ignored, and a document with several labels uses the lowest. Null is a valid
    stratum. Duplicate rows count once because they are not independent samples.
    """
    ship_package(signals.sparkSession)
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    scores = array(
        *(
            struct(lit(rule.name).alias("rule"), _level(rule).alias("level"))
            for rule in rules
        )
    )
    scored = signals.where(~col("base_failed")).select(
        "doc_id", col(stratum).cast("string").alias("stratum"), scores.alias("scores")
    )
    holdout = (
        lookup(scored, doc_labels, ["doc_id"], "inner")
        .distinct()
        .select("stratum", "good", inline("scores"))
    )
    counts = count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    histograms = materialize(holdout.groupBy("stratum", "rule", "level").agg(*counts))
    significance = (1 - confidence) / max(
        histograms.select("stratum", "rule").distinct().count(), 1
    )
    risks = {rule.name: rule.risk for rule in rules}

    def calibrate_group(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        good, bad = (
            np.bincount(histogram["level"], histogram[name], GRID_STEPS + 1)
            for name in ("good", "bad")
        )
        result = choose_cutoff(
            good.astype(np.int64), bad.astype(np.int64), risks[key[1]], significance
        )
        return pd.DataFrame([(*key, *result)] if result else [])

    return histograms.groupBy("stratum", "rule").applyInPandas(
        calibrate_group, _CUTOFFS_SCHEMA
    )


def _level(rule: Rule) -> Column:
    """Return the index of the lowest grid step at or above the document's score."""
    return least(greatest(ceil(rule.score() * GRID_STEPS), lit(0)), lit(GRID_STEPS))


def choose_cutoff(
    good_counts: np.ndarray, bad_counts: np.ndarray, risk: float, significance: float
) -> tuple[float, int, int, float] | None:
    """Select a cutoff from the counts of good and bad documents at each grid step.

    Return `(cutoff, n_good, n_good_rejected, risk_bound)`, or None if no certified cutoff reduces errors.
    """
    trials = int(good_counts.sum())
    rejected = trials - np.cumsum(good_counts)
    is_certified = binomial_cdf(rejected, trials, risk) <= significance
    errors = np.where(is_certified, rejected + np.cumsum(bad_counts), np.inf)
    if errors.min() >= bad_counts.sum():
        return None
    best_steps = np.flatnonzero(errors == errors.min())
    step = best_steps[len(best_steps) // 2]
    return (
        step / GRID_STEPS,
        trials,
        int(rejected[step]),
        clopper_pearson_upper_bound(rejected[step], trials, significance),
    )


def binomial_cdf(
    max_successes: np.ndarray | int, trials: int, rate: float
) -> np.ndarray:
    """Return the exact binomial probability of at most `max_successes` successes."""
    k = np.arange(np.max(max_successes))
    log_ratios = np.log((trials - k) / (k + 1)) + np.log(rate) - np.log1p(-rate)
    log_pmf = trials * np.log1p(-rate) + np.concatenate([[0.0], np.cumsum(log_ratios)])
    return np.exp(np.logaddexp.accumulate(log_pmf)[max_successes])


def clopper_pearson_upper_bound(
    successes: int, trials: int, significance: float
) -> float:
    """Compute the one-sided Clopper-Pearson upper bound on a binomial proportion by bisection."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_cdf(successes, trials, middle) > significance
            else (low, middle)
        )
    return high


def apply_quality_rules(
    signals: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add `failed_rules`, the names of the rules whose cutoff a document exceeds, and a `kept` flag.

    A document is kept unless it fails the base check or a rule. A score equal to the cutoff passes, and a stratum
    without cutoffs uses only the base check. Existing `failed_rules` and `kept` columns are overwritten, and all
    others are preserved.
    """
    key_col = unique_column_name(signals, "stratum")
    cutoffs_col = unique_column_name(signals, "cutoffs")
    by_rule = map_from_entries(collect_list(struct("rule", "cutoff")))
    by_stratum = cutoffs.groupBy("stratum").agg(by_rule).toDF(key_col, cutoffs_col)
    joined = lookup(
        signals.withColumn(key_col, col(stratum).cast("string")),
        by_stratum,
        [key_col],
        nulls_match=True,
    )
    failed_rules = (
        when(_level(rule) / GRID_STEPS > col(cutoffs_col)[rule.name], rule.name)
        for rule in rules
    )
    evaluated = joined.withColumn(
        "failed_rules", array_compact(array(*failed_rules))
    ).drop(key_col, cutoffs_col)
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )
