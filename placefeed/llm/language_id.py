"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary n-gram classifier separates the
languages with that bit set from the rest. The prediction is the language whose codeword minimizes
the loss, with each bit weighted by its classifier's accuracy on that language.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from placefeed.llm.batches import map_arrow_partitions, make_row_udf, batches_to_rows
from placefeed.llm.calibration import fit_platt_scaling
from placefeed.llm.frames import bounded_sample, with_struct_fields

UNDETERMINED = "und"

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
_BYTES_PER_CHUNK = 1 << 14
# Pseudo-count of zero-weight n-grams added to each text when averaging its scores.
_PRIOR_NGRAMS = 10
# Weight of the mean rates across languages when smoothing each language's n-gram rates.
_SHARED_RATE = 0.01
_MIN_RATE = 1e-8
_MAX_EXHAUSTIVE_LANGUAGES = 6
_CODE_TRIALS = 200
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model with one codeword per language and one binary classifier per bit."""

    languages: list[str]
    code: np.ndarray  # (language, bit): +1 or -1
    gram_weights: np.ndarray  # (n-gram, bit)
    calibration: np.ndarray  # (bit, 2): slope and intercept
    loss_weights: np.ndarray  # (language, bit)

    def probabilities(self, text: str) -> np.ndarray:
        """Return the probability of each language for `text`."""
        slopes, intercepts = self.calibration.T
        return self.decode(
            slopes * _compute_bit_scores(self.gram_weights, text) + intercepts
        )

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Convert per-bit log odds to language probabilities."""
        losses = (self.loss_weights * np.logaddexp(0, -self.code * log_odds)).sum(
            axis=1
        )
        likelihoods = np.exp(losses.min() - losses)
        return likelihoods / likelihoods.sum()


def fit_language_model(
    labelled_df: DataFrame, texts_per_language: int = 2000
) -> LanguageModel:
    """Train on `text` and `lang`, using up to `texts_per_language` distinct texts per language.

    Rows with a null language or no letters are ignored.
    """
    valid_df = labelled_df.filter(isnotnull("lang") & _has_letter())
    sample_df = bounded_sample(
        valid_df.select("lang", "text"), texts_per_language, by="lang"
    )
    languages, counts = _collect_ngram_counts(sample_df)
    code = build_codewords(len(languages))
    ngram_weights = _fit_bit_classifiers(counts, code)

    score_udf = make_row_udf(
        lambda text: _compute_bit_scores(ngram_weights, text), "array<double>"
    )
    scored_rows = sorted(sample_df.select("lang", score_udf("text")).collect())
    labels = np.array([languages.index(lang) for lang, _ in scored_rows], int)
    scores = np.reshape(
        [bit_scores for _, bit_scores in scored_rows], (len(labels), code.shape[1])
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    platt_params = [
        fit_platt_scaling(x, y > 0, sample_weights)
        for x, y in zip(scores.T, code[labels].T)
    ]
    calibration = np.reshape(platt_params, (-1, 2))
    is_correct = (calibration[:, 0] * scores + calibration[:, 1]) * code[labels] > 0
    loss_weights = _compute_loss_weights(code, labels, is_correct)
    return LanguageModel(languages, code, ngram_weights, calibration, loss_weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Add `lang_pred`, its probability `score` and an `ambiguous` flag, using only the full `text`.

    A text is ambiguous if the top two probabilities differ by less than `min_margin`; exact ties
    are broken alphabetically. If the text is null or has no letters, or the model has no
    languages, the result is `und` with score 0 and is not flagged as ambiguous.
    """
    return with_struct_fields(docs, _predict_language(model, min_margin))


def filter_unambiguous_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Keep rows whose `text` has a letter and is not flagged ambiguous by `identify_languages`."""
    return docs.filter(_has_letter()).filter(
        ~_predict_language(model, min_margin)["ambiguous"]
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a matrix of well-separated +1/-1 codewords, one row per language.

    Small language sets use an exhaustive code with one bit per binary split. Larger sets use the
    best of several random balanced codes, with length logarithmic in the number of languages.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2**num_languages // 2)
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    base_code = np.tile((np.arange(num_languages) % 2 * 2 - 1)[:, None], num_bits)
    return max(
        (rng.permuted(base_code, axis=0) for _ in range(_CODE_TRIALS)),
        key=code_distance,
    )


def code_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(
        distances[~np.eye(len(code), dtype=bool)].min(initial=max(code.shape[1], 1))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel, min_margin: float) -> Column:
    def predict(text: str | None) -> tuple[str, float, bool]:
        if not (model.languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0, False
        probs = model.probabilities(text)
        second_prob, top_prob = sorted([0.0, *probs.tolist()])[-2:]
        return (
            model.languages[probs.argmax()],
            top_prob,
            top_prob - second_prob < min_margin,
        )

    return make_row_udf(predict, "lang_pred string, score double, ambiguous boolean")(
        "text"
    )


def _iter_ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield hashed byte n-grams (n >= 2) of the lowercased words in `text`, in chunks."""
    normalized = b" %b " % b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY).split()
    )
    for start in range(0, len(normalized), _BYTES_PER_CHUNK):
        chunk = normalized[start : start + _BYTES_PER_CHUNK + _MAX_NGRAM_LENGTH - 1]
        hashes = symbols = np.frombuffer(chunk, np.uint8).astype(np.uint32)
        for shift in range(1, _MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] * np.uint32(257) + symbols[shift:]) * np.uint32(
                0x9E3779B1
            )
            yield hashes[:_BYTES_PER_CHUNK] >> (32 - _FEATURE_BITS)


def _compute_bit_scores(ngram_weights: np.ndarray, text: str) -> np.ndarray:
    """Return the smoothed mean n-gram weight of `text` for each bit."""
    total = np.zeros(ngram_weights.shape[1])
    num_ngrams = _PRIOR_NGRAMS
    for ngrams in _iter_ngram_hashes(text):
        total += np.ones(len(ngrams), np.float32) @ ngram_weights.take(ngrams, axis=0)
        num_ngrams += len(ngrams)
    return total / num_ngrams


def _collect_ngram_counts(sample_df: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the sorted languages and a matrix of hashed n-gram counts per language."""
    partial_counts = map_arrow_partitions(
        sample_df, _count_partition_ngrams, "lang string, gram long, n long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), 1 << _FEATURE_BITS))
    lang_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return languages, counts


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _FEATURE_BITS, np.int64))
    for lang, text in batches_to_rows(batches):
        for ngrams in _iter_ngram_hashes(text):
            np.add.at(counts[lang], ngrams, 1)
    for lang, lang_counts in counts.items():
        ngrams = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {"lang": [lang] * len(ngrams), "gram": ngrams, "n": lang_counts[ngrams]}
        )


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit naive Bayes weights: the log ratio of mean n-gram rates between each bit's classes."""
    rates = counts / counts.sum(axis=1, keepdims=True)
    rates += _SHARED_RATE * rates.sum(axis=0) / max(len(rates), 1) + _MIN_RATE
    pos_rates, neg_rates = (
        rates.T @ mask / mask.sum(axis=0) for mask in (code > 0, code < 0)
    )
    return np.ascontiguousarray(np.log(pos_rates / neg_rates), np.float32)


def _compute_loss_weights(
    code: np.ndarray, labels: np.ndarray, is_correct: np.ndarray
) -> np.ndarray:
    """Weight each bit by its classifier's accuracy on each language.

    The bits that separate two languages carry redundant evidence, so the weights are scaled to
    avoid double counting it.
    """
    num_correct = np.ones(code.shape)
    np.add.at(num_correct, labels, is_correct)
    return (
        num_correct
        / num_correct.sum(axis=1, keepdims=True)
        * code.shape[1]
        / code_distance(code)
    )
