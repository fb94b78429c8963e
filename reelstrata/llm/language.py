"""Language identification for potentially multilingual texts (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed byte n-grams, counted across all labelled texts. A text is split
into short segments, each assumed to be monolingual. Expectation-maximisation estimates the languages' mixture weights,
and languages are selected greedily by descending weight while each improves the likelihood by more than a penalty.

A uniform background model acts as an extra mixture component. It absorbs segments that no trained language explains,
which would otherwise all be assigned to the closest language, however poor the fit.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from reelstrata.llm.arrays import (
    GOLDEN_GAMMA,
    concat_utf8,
    counts_to_offsets,
    concat_ranges,
)
from reelstrata.llm.tasks import Columns, annotate, map_batches, pieces, sanitise_utf8
from reelstrata.llm.words import LETTERS, SPACE

UNDETERMINED = "und"
# Limits the broadcast size: the model uses half a megabyte per language.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 4)
_NGRAM_HASH_BITS = 17
_SMOOTHING = 0.05
_SEGMENT_BYTES = 32
_SEGMENTS_AT_ONCE = 2048
# Lower bound on a segment's likelihood ratio between any two languages.
_MIN_LIKELIHOOD_RATIO = 1e-4
_EM_ITERATIONS = 16
# Penalty per extra language, in nats, on top of the Bayesian information criterion. Exceeds any single segment's gain.
_LANGUAGE_PENALTY = 10.0


@dataclass(frozen=True)
class LanguageModel:
    """N-gram `log_probabilities` with one row per hash and one column per language. Row 0 represents no n-gram."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(
    labelled_df: DataFrame, most_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model from the n-gram counts of each full `text`, grouped by `lang`.

    Rows with a null language or no letters are skipped, and duplicate rows are counted each time. Other columns are
    ignored. Raises `ValueError` if there are more than `most_languages` languages.
    """
    examples_df = labelled_df.select(
        col("lang").cast("string"), sanitise_utf8()
    ).filter(isnotnull("lang"))
    if (
        num_languages := examples_df.select("lang").distinct().count()
    ) > most_languages:
        raise ValueError(f"{num_languages} languages are more than {most_languages}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(2**_NGRAM_HASH_BITS, np.int64))
        for rows in (
            batch[chunk] for batch in batches for chunk in pieces(batch["text"])
        ):
            rows = rows.filter(_has_letter(rows["text"]))
            for language in rows["lang"].unique():
                for ngrams in _hash_ngrams(
                    rows["text"].filter(pc.equal(rows["lang"], language))
                )[0]:
                    totals[language.as_py()] += np.bincount(
                        ngrams, minlength=2**_NGRAM_HASH_BITS
                    )
        for language, counts in totals.items():
            observed = np.flatnonzero(counts[1:]) + 1
            yield {
                "lang": [language] * len(observed),
                "gram": observed,
                "count": counts[observed],
            }

    partial_counts_df = map_batches(
        examples_df, count_ngrams, "lang string, gram int, count long"
    )
    counts_table = (
        partial_counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts_table["lang"].unique().sort()
    counts = np.full((2**_NGRAM_HASH_BITS, len(languages)), _SMOOTHING)
    lang_indices = pc.index_in(counts_table["lang"], languages).to_numpy()
    counts[counts_table["gram"].to_numpy(), lang_indices] += counts_table[
        "count"
    ].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    log_probabilities[0] = 0
    return LanguageModel(tuple(languages.to_pylist()), log_probabilities)


def with_languages(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `languages` (with shares), the main language `lang_pred`, `score` and `coverage` for each full text.

    The score is the main language's share, and the coverage is the total share of all detected languages. Both are
    discounted to the extent that an unselected language also explains the main language's segments. Gibberish and
    unknown scripts are not attributed to any language. A text containing only these has empty `languages` and score 0,
    and `lang_pred` is the closest language.

    Null texts and texts without letters are labelled `und` with score 0, as are all texts if the model is empty. Ties
    are broken by language name. Rows are processed independently. Existing columns with the four output names are
    overwritten; all others are preserved.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, coverage double, languages array<struct<lang: string, share: double>>"
    return annotate(
        docs_df,
        lambda texts: _identify_languages(texts, broadcast_model.value),
        schema,
        text_col,
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-gram at each byte of the lowercased words. Return one array per n-gram order and the text offsets."""
    data, offsets = concat_utf8(
        pc.utf8_lower(pc.binary_join_element_wise("", texts, "", " "))
    )
    letters = np.frombuffer(data.translate(LETTERS), np.uint8)
    is_extra_space = np.concatenate(
        [[False], (letters[1:] == SPACE) & (letters[:-1] == SPACE)]
    )
    is_extra_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    byte_windows = np.ndarray(
        offsets[-1], "<u4", letters[~is_extra_space].tobytes() + bytes(3), strides=1
    ).copy()
    ngrams = []
    for order in _NGRAM_ORDERS:
        hashes = (byte_windows & 256**order - 1) * (
            GOLDEN_GAMMA >> 32
        ) >> 32 - _NGRAM_HASH_BITS
        hashes[(offsets[1:, None] - np.arange(1, order)).ravel()] = 0
        ngrams.append(hashes)
    return ngrams, offsets


def _score_segments(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-segment log-likelihood matrix (background model last) and the segment count per text."""
    ngrams, offsets = _hash_ngrams(texts)
    counts = np.maximum(np.diff(offsets) // _SEGMENT_BYTES, 1)
    starts = (
        np.repeat(offsets[:-1], counts)
        + concat_ranges(np.zeros_like(counts), counts) * _SEGMENT_BYTES
    )
    bounds = np.append(starts, offsets[-1])
    scores = []
    for batch_start in range(0, len(starts), _SEGMENTS_AT_ONCE):
        batch_bounds = bounds[batch_start : batch_start + _SEGMENTS_AT_ONCE + 1]
        byte_scores = sum(
            model.log_probabilities.take(
                hashes[batch_bounds[0] : batch_bounds[-1]], axis=0
            )
            for hashes in ngrams
        )
        scores.append(np.add.reduceat(byte_scores, batch_bounds[:-1] - batch_bounds[0]))
    # An n-gram of each order starts at every byte except the last few of a text.
    ngram_counts = np.diff(bounds) * len(_NGRAM_ORDERS)
    ngram_counts[np.cumsum(counts) - 1] -= sum(_NGRAM_ORDERS) - len(_NGRAM_ORDERS)
    scores_with_background = np.vstack(
        [*np.concatenate(scores).T, ngram_counts * -np.log(2**_NGRAM_HASH_BITS)]
    )
    # Normalise because overlapping n-grams count each byte several times.
    return scores_with_background / sum(_NGRAM_ORDERS), counts


def fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run batched expectation-maximisation. Return each text's weights over `allowed` languages and log-likelihood.

    Rows are languages. The columns of `likelihoods` are segments grouped by text, with `counts` segments per text.
    """
    starts = counts_to_offsets(counts)[:-1]
    weights = allowed / allowed.sum(axis=0)
    for _ in range(_EM_ITERATIONS):
        joint = np.repeat(weights, counts, axis=1)
        joint *= likelihoods
        evidence = joint.sum(axis=0)
        joint /= evidence
        weights = np.add.reduceat(joint, starts, axis=1) / counts
    return weights, np.add.reduceat(np.log(evidence), starts)


def select_language_mixture(likelihoods: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Greedily select languages by penalised likelihood and return their weights. Unselected languages get zero."""
    all_langs = np.ones((len(likelihoods), len(counts)), bool)
    ranks = np.argsort(
        np.argsort(
            -fit_mixture_weights(likelihoods, counts, all_langs)[0],
            axis=0,
            kind="stable",
        ),
        axis=0,
    )
    monolingual_scores = np.add.reduceat(
        np.log(likelihoods), counts_to_offsets(counts)[:-1], axis=1
    )
    weights = np.eye(len(likelihoods))[:, monolingual_scores.argmax(axis=0)]
    best_scores = monolingual_scores.max(axis=0)
    active_texts = np.arange(len(counts))
    for num_components in range(2, len(likelihoods) + 1):
        new_weights, new_scores = fit_mixture_weights(
            likelihoods, counts, ranks[:, active_texts] < num_components
        )
        improved = new_scores - best_scores > _LANGUAGE_PENALTY + np.log(counts) / 2
        if not improved.any():
            break
        likelihoods = likelihoods[:, np.repeat(improved, counts)]
        counts = counts[improved]
        active_texts = active_texts[improved]
        best_scores = new_scores[improved]
        weights[:, active_texts] = new_weights[:, improved]
    return weights


def _main_language_confidence(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
    main_langs: np.ndarray,
) -> np.ndarray:
    """Return the main language's probability against the unselected trained languages, on its assigned segments."""
    joint = np.repeat(weights, counts, axis=1) * likelihoods
    main_index = np.repeat(main_langs, counts), np.arange(counts.sum())
    log_ratios = np.log(likelihoods / likelihoods[main_index]) * (
        joint[main_index] / joint.sum(axis=0)
    )
    unselected_scores = np.where(
        weights == 0,
        np.add.reduceat(log_ratios, counts_to_offsets(counts)[:-1], axis=1),
        -np.inf,
    )[:-1]
    return np.exp(-np.logaddexp.reduce(unselected_scores, axis=0, initial=0.0))


def _identify_languages(texts: pa.Array, model: LanguageModel) -> Columns:
    predicted = [UNDETERMINED] * len(texts)
    mixtures = [[]] * len(texts)
    score, coverage = np.zeros((2, len(texts)))
    rows = np.flatnonzero(_has_letter(texts))
    if len(rows) and model.languages:
        scores, counts = _score_segments(texts.take(rows), model)
        likelihoods = np.maximum(
            np.exp(scores - scores.max(axis=0)), _MIN_LIKELIHOOD_RATIO
        )
        all_weights = select_language_mixture(likelihoods, counts)
        weights = all_weights[:-1]
        text_scores = np.add.reduceat(
            scores[:-1], counts_to_offsets(counts)[:-1], axis=1
        )
        main_langs = np.where(
            weights.any(axis=0), weights.argmax(axis=0), text_scores.argmax(axis=0)
        )
        confidence = _main_language_confidence(
            likelihoods, counts, all_weights, main_langs
        )
        score[rows], coverage[rows] = (
            np.minimum([weights.max(axis=0), weights.sum(axis=0)], 1) * confidence
        )
        for row, row_weights, lang_index in zip(
            rows, weights.T.tolist(), main_langs, strict=True
        ):
            detected = (
                entry
                for entry in zip(model.languages, row_weights, strict=True)
                if entry[1] > 0
            )
            mixtures[row] = sorted(detected, key=lambda entry: -entry[1])
            predicted[row] = model.languages[lang_index]
    return {
        "lang_pred": predicted,
        "score": score,
        "coverage": coverage,
        "languages": mixtures,
    }
