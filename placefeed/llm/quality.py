"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good text and one on bad. A text that resembles the good
examples compresses better with the first. Its advantage, the bytes saved per byte of text, is
calibrated into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from placefeed.llm.batches import make_row_udf
from placefeed.llm.calibration import fit_platt_scaling, sigmoid
from placefeed.llm.frames import bounded_sample, with_struct_fields
from placefeed.storage import materialize

# Compress passages separately, or back-references in a long text would outweigh the dictionary.
_PASSAGE_CHARS = 1024
_DICTIONARY_BYTES = 110_000
_MIN_TRAINING_PASSAGES = 16
_MIN_TRAINING_BYTES = 4096
# Short texts are noisy, so every text is smoothed with this many bytes at the typical advantage.
_PRIOR_BYTES = 128
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    """Compression dictionaries for good and bad text."""

    good: bytes
    bad: bytes

    def compare(self, text: str | None) -> tuple[int, int]:
        """Return the bytes saved by the good dictionary over the bad, and the text's byte size."""
        good_compressor, bad_compressor = self._compressors
        saved_bytes = total_bytes = 0
        for start in range(0, len(text or ""), _PASSAGE_CHARS):
            passage = text[start : start + _PASSAGE_CHARS].encode()
            saved_bytes += len(bad_compressor.compress(passage)) - len(
                good_compressor.compress(passage)
            )
            total_bytes += len(passage)
        return saved_bytes, total_bytes

    def __getstate__(self) -> dict[str, bytes]:
        """Exclude the cached compressors, which cannot be pickled. Each task creates its own."""
        return {"good": self.good, "bad": self.bad}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            )
            for content in (self.good, self.bad)
        ]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries, their median (`typical`) advantage, and its linear calibration to log odds."""

    dictionaries: CompressionDictionaries
    typical: float
    slope: float
    intercept: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 4000
) -> QualityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `quality` of 1 (good) or 0 (bad).

    At most `max_per_class` labels are sampled per class, and the same limit applies to the passages
    that train each dictionary. Calibration uses out-of-fold measurements, reweighted to the true
    class proportions. Other labels and null texts are ignored. With no training data, every score
    is 0.5.
    """
    valid_labels = labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
    class_sizes = dict(valid_labels.groupBy("quality").count().collect())
    sampled_labels = bounded_sample(
        valid_labels.select("doc_id", "quality"), max_per_class, by="quality"
    )
    texts = docs.filter(isnotnull("text")).select("doc_id", "text")
    fold = pmod(xxhash64("text"), lit(_NUM_FOLDS)).alias("fold")
    sample = materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("quality", fold, "text")
        .distinct()
    )

    passage_array = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}+"), 0)
    all_passages = sample.select(
        "quality", "fold", explode(passage_array).alias("text")
    )
    sampled_passages = bounded_sample(all_passages, max_per_class, by="quality")
    passages = sorted(sampled_passages.select(xxhash64("text"), "*").collect())

    fold_dictionaries = [
        _train_dictionaries([row for row in passages if row.fold != fold])
        for fold in range(_NUM_FOLDS)
    ]
    compare_udf = make_row_udf(
        lambda fold, text: fold_dictionaries[fold].compare(text),
        "saved long, size long",
    )
    measurements = with_struct_fields(sample, compare_udf("fold", "text")).select(
        "quality", "saved", "size"
    )
    quality, saved_bytes, total_bytes = (
        np.array(sorted(measurements.collect()), int).reshape(-1, 3).T
    )
    median_advantage = (
        float(np.median(saved_bytes / np.maximum(total_bytes, 1)))
        if len(total_bytes)
        else 0.0
    )
    weights = (
        np.array([class_sizes[label] for label in quality])
        / np.bincount(quality)[quality]
    )
    coefficients = fit_platt_scaling(
        _smoothed_advantage(saved_bytes, total_bytes, median_advantage),
        quality == 1,
        weights,
    )
    return QualityModel(_train_dictionaries(passages), median_advantage, *coefficients)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the `advantage` of the good dictionary on the whole `text`, and its `score` in [0, 1].

    A null or empty text falls back to the typical advantage and the corresponding score.
    """

    def score_text(text: str | None) -> tuple[float, float]:
        advantage = _smoothed_advantage(
            *model.dictionaries.compare(text), model.typical
        )
        return advantage, float(sigmoid(model.slope * advantage + model.intercept))

    return with_struct_fields(
        docs, make_row_udf(score_text, "advantage double, score double")("text")
    )


def _smoothed_advantage(
    saved_bytes: ArrayLike, total_bytes: ArrayLike, prior: float
) -> ArrayLike:
    return (saved_bytes + _PRIOR_BYTES * prior) / (total_bytes + _PRIOR_BYTES)


def _train_dictionaries(passages: Sequence[Row]) -> CompressionDictionaries:
    good_passages = [row.text.encode() for row in passages if row.quality == 1]
    bad_passages = [row.text.encode() for row in passages if row.quality == 0]
    return CompressionDictionaries(
        _build_dictionary(good_passages), _build_dictionary(bad_passages)
    )


def _build_dictionary(passages: list[bytes]) -> bytes:
    """Train a dictionary, or return the concatenated passages if there is too little data."""
    content = b"".join(passages)
    if len(passages) < _MIN_TRAINING_PASSAGES or len(content) < _MIN_TRAINING_BYTES:
        return content
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES,
        passages,
        k=200,
        d=8,
        split_point=1.0,
        level=_COMPRESSION_LEVEL,
    )
    return dictionary.as_bytes()
