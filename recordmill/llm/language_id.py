"""Language identification for documents that may mix languages.

Each language is modeled as a distribution of character n-grams, counted over the whole training
corpus. A document is split into short segments, each assumed to be in one language.
Expectation-maximisation (EM) estimates the mixture weights of a set of languages, and languages are
added greedily while each addition raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from recordmill.functions.expressions import ColumnOrName
from recordmill.llm.arrays import (
    list_array,
    enumerate_runs,
    lengths_to_offsets,
    sum_runs,
)
from recordmill.llm.counting import collect_counts
from recordmill.llm.texts import SPACE, normalize_texts, apply_text_udf, sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256
GRAM_SIZE = 4
SEGMENT_GRAMS = 32

_GRAM_BITS = 16
_SMOOTHING = 0.1
# N-grams overlap, so their log-likelihoods count each character several times.
_OVERLAP = 3
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-4
_RESULT_SCHEMA = (
    "lang string, score double, mixture array<struct<lang: string, share: double>>"
)


class LanguageProfiles(NamedTuple):
    """Per-language n-gram models.

    `log_likelihoods` is indexed by [language, n-gram bucket]. `log_priors` is the log of each
    language's share of the training n-grams.
    """

    languages: list[str]
    log_likelihoods: np.ndarray
    log_priors: np.ndarray


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit n-gram profiles on all rows with a non-null `lang`, including duplicates. Null text adds no n-grams."""
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"Column lang has more than {MAX_LANGUAGES} values")

    def get_count_indices(batch: pa.RecordBatch) -> np.ndarray:
        ngrams, offsets = _hash_ngrams(batch["text"])
        language_ids = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        return np.repeat(language_ids << _GRAM_BITS, np.diff(offsets)) + ngrams

    counts = collect_counts(
        labelled_df, get_count_indices, (len(languages), 1 << _GRAM_BITS)
    )
    observed_ids = np.flatnonzero(counts.any(axis=1))
    counts = counts[observed_ids].astype(np.float64)
    totals = counts.sum(axis=1, keepdims=True)
    # Smooth toward the mean of all languages so that an n-gram unseen in training favors no language.
    background = ((counts / totals).sum(axis=0) + 1 / (1 << _GRAM_BITS)) / (
        len(observed_ids) + 1
    )
    likelihoods = (1 - _SMOOTHING) * counts / totals + _SMOOTHING * background
    log_priors = np.log(totals[:, 0] / max(totals.sum(), 1))
    return LanguageProfiles(
        [languages[row] for row in observed_ids],
        np.log(likelihoods).astype(np.float32),
        log_priors,
    )


def language_mixture(
    profiles: LanguageProfiles, text: ColumnOrName = "text", penalty: float = 8.0
) -> Column:
    """Return a (lang, score, mixture) struct computed over each full text.

    `mixture` lists (lang, share) by descending share, and `lang` is its top language. A language is
    added to the mixture if it raises the log-likelihood by more than `penalty` plus half the logarithm
    of the number of segments. `score` is the top language's share times the posterior probability
    that its segments are in that language. Ties are broken by the code point order of the languages.

    A text that is null or has no letters gets `und`, a score of 0 and an empty mixture, as does every
    text if `profiles` has no languages.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def identify_languages(texts: pa.Array) -> pa.Array:
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if valid_rows.size and profiles.languages:
            log_likelihoods, segment_counts = _segment_log_likelihoods(
                profiles, texts.take(valid_rows)
            )
            shares[valid_rows, :-1] = select_mixtures(
                log_likelihoods, segment_counts, profiles.log_priors, penalty
            )
            scores[valid_rows] = _confidence(
                log_likelihoods,
                segment_counts,
                profiles.log_priors,
                shares[valid_rows, :-1],
            )
        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        components = pa.record_batch(
            {
                "lang": labels.take(order[sorted_shares > 0]),
                "share": sorted_shares[sorted_shares > 0],
            }
        )
        mixtures = list_array(
            components.to_struct_array(),
            lengths_to_offsets((sorted_shares > 0).sum(axis=1)),
        )
        top_languages = labels.take(
            np.where(sorted_shares[:, 0] > 0, order[:, 0], len(labels) - 1)
        )
        return pa.record_batch(
            {"lang": top_languages, "score": scores, "mixture": mixtures}
        ).to_struct_array()

    return apply_text_udf(identify_languages, _RESULT_SCHEMA, text)


def select_mixtures(
    log_likelihoods: np.ndarray,
    segment_counts: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return each document's language shares, chosen by greedy forward selection.

    `log_likelihoods` is indexed by [segment, language]. `segment_counts` is the number of segments per document.
    """
    offsets = lengths_to_offsets(segment_counts)
    one_hot = np.eye(len(log_priors))
    shares = one_hot[(sum_runs(log_likelihoods, offsets) + log_priors).argmax(axis=1)]
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    min_gains = penalty + np.log(segment_counts) / 2
    active = np.ones(len(segment_counts), bool)
    while active.any():
        doc_indices = np.flatnonzero(active)
        active_likelihoods = likelihoods[np.repeat(active, segment_counts)]
        active_counts = segment_counts[doc_indices]
        marginals = (
            active_likelihoods * np.repeat(shares[doc_indices], active_counts, axis=0)
        ).sum(axis=1)
        # Upper bound on a language's gain: assign it every segment that it fits better than the current mixture.
        gain_bounds = sum_runs(
            np.log(np.maximum(active_likelihoods / marginals[:, None], 1)),
            lengths_to_offsets(active_counts),
        )
        gain_bounds[shares[doc_indices] > 0] = 0
        can_improve = gain_bounds.max(axis=1) > min_gains[doc_indices]
        old_log_likelihoods = sum_runs(
            np.log(marginals), lengths_to_offsets(active_counts)
        )[can_improve]
        doc_indices = doc_indices[can_improve]
        initial_shares = (
            0.9 * shares[doc_indices]
            + 0.1 * one_hot[gain_bounds[can_improve].argmax(axis=1)]
        )
        new_shares, new_log_likelihoods = estimate_shares(
            active_likelihoods[np.repeat(can_improve, active_counts)],
            active_counts[can_improve],
            initial_shares,
        )
        accepted = new_log_likelihoods - old_log_likelihoods > min_gains[doc_indices]
        shares[doc_indices[accepted]] = new_shares[accepted]
        active = np.isin(np.arange(len(segment_counts)), doc_indices[accepted])
    return shares


def estimate_shares(
    likelihoods: np.ndarray, segment_counts: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from the initial `shares` and return the fitted shares and their log-likelihoods. Zeros stay zero."""
    offsets = lengths_to_offsets(segment_counts)
    unconverged = np.ones((len(segment_counts), 1), bool)
    for _ in range(_MAX_ITERATIONS):
        joint = likelihoods * np.repeat(shares, segment_counts, axis=0)
        new_shares = (
            sum_runs(joint / joint.sum(axis=1, keepdims=True), offsets)
            / segment_counts[:, None]
        )
        unconverged &= (
            np.abs(new_shares - shares).max(axis=1, keepdims=True)
            > _CONVERGENCE_TOLERANCE
        )
        if not unconverged.any():
            break
        shares = np.where(unconverged, new_shares, shares)
    return shares, sum_runs(
        np.log((likelihoods * np.repeat(shares, segment_counts, axis=0)).sum(axis=1)),
        offsets,
    )


def _confidence(
    log_likelihoods: np.ndarray,
    segment_counts: np.ndarray,
    log_priors: np.ndarray,
    shares: np.ndarray,
) -> np.ndarray:
    top_ids = shares.argmax(axis=1)
    joint = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ) * np.repeat(shares, segment_counts, axis=0)
    responsibilities = joint[
        np.arange(len(joint)), np.repeat(top_ids, segment_counts)
    ] / joint.sum(axis=1)
    logits = (
        sum_runs(
            log_likelihoods * responsibilities[:, None],
            lengths_to_offsets(segment_counts),
        )
        + log_priors
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shares.max(axis=1) * odds[np.arange(len(odds)), top_ids] / odds.sum(axis=1)


def _segment_log_likelihoods(
    profiles: LanguageProfiles, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, offsets = _hash_ngrams(texts)
    segment_counts = -(-np.diff(offsets) // SEGMENT_GRAMS)
    text_indices, segment_indices = enumerate_runs(segment_counts)
    starts, ngrams = offsets[
        text_indices
    ] + segment_indices * SEGMENT_GRAMS, ngrams.astype(np.intp)
    sums = [
        np.add.reduceat(profile.take(ngrams), starts)
        for profile in profiles.log_likelihoods
    ]
    return np.column_stack(sums).astype(np.float64) / _OVERLAP, segment_counts


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram ending at each letter or word end, and each text's offset into them."""
    codes, offsets, _ = normalize_texts(texts.to_pylist(), "LM")
    hashes = np.zeros(len(codes), np.uint32)
    shifted_codes = codes
    for _ in range(GRAM_SIZE):
        hashes = (hashes + shifted_codes) * np.uint32(0x9E3779B1)
        shifted_codes = np.roll(shifted_codes, 1)
        shifted_codes[offsets[:-1]] = SPACE
    buckets = np.delete(hashes >> np.uint32(32 - _GRAM_BITS), offsets[:-1]).view(
        np.int32
    )
    return buckets, offsets - np.arange(len(offsets))
