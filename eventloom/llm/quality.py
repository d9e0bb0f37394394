"""A text quality score from compression: good text shrinks more beside good text than beside bad.

Two zstandard dictionaries are built, one from documents labelled good and one from documents
labelled bad. A document is compressed with each of them, block by block so that the dictionary
matters throughout a long text. The difference of the two sizes per byte, read together with the
size itself, becomes a probability by a logistic curve fitted on labelled documents that the
dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.sampling import per_class
from eventloom.session import materialize

BLOCK = 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]  # of what size_features returns


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def _spread(blocks: list[bytes], most: int = 4) -> list[bytes]:
    """Up to ``most`` blocks at equal distances, from the first one on."""
    n = min(most, len(blocks))
    return [blocks[i * len(blocks) // n] for i in range(n)]


def _dictionary(texts: Iterable[Iterable[bytes]], size: int) -> bytes:
    """A dictionary of ``size`` bytes from some blocks of each text; of few texts, their own words."""
    samples = [block for blocks in texts for block in blocks]
    total = sum(map(len, samples))
    if len(samples) >= 20 and total >= 20_000:
        try:
            return zstandard.train_dictionary(min(size, total // 16), samples, level=LEVEL).as_bytes()
        except zstandard.ZstdError:  # the samples have too little in common, such as copies of one line
            pass
    return b"\n".join(samples)[-size:]


@cache
def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in (good, bad):
        known = zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None
        if known:
            known.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(LEVEL, dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False))
    return made


def size_features(text: str | None, good: bytes, bad: bytes) -> tuple[float, float, float, float]:
    """What good text saves over bad text, the size beside good text, and fixed costs, each by length; then 1.

    All blocks of the text count. Fixed costs matter for short texts only. An empty text has zeros.
    """
    blocks = _blocks(text)
    by_good, by_bad = (sum(len(c.compress(b)) for b in blocks) for c in _compressors(good, bad))
    size = max(1, sum(map(len, blocks)))
    return 10 * (by_bad - by_good) / size, 10 * by_good / size, 100 * len(blocks[:1]) / size, 1.0


def _logistic(a: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Weights of the most likely logistic curve, slightly shrunk (Newton's method)."""
    w, shrink = np.zeros(a.shape[1]), 1e-2 * np.eye(a.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= np.linalg.solve((a.T * (p * (1 - p))) @ a + shrink, a.T @ (p - y) + shrink @ w)
    return tuple(float(v) for v in w)


def fit_quality(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = 1600, size: int = 1 << 16
) -> QualityModel:
    """Fit on about ``most`` rows per class with label 1 (good) or 0 (bad).

    Half of them make the dictionaries of ``size`` bytes, from up to four blocks all over each text. The
    other half calibrate the curve, by their whole texts, as scores do. Repeated rows are in one half.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    sample = materialize(per_class(rows.where("text <> ''"), "label", "key", most))

    @F.pandas_udf("array<binary>")
    def some_blocks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _spread(_blocks(t)))

    found = sample.select("key", "label", some_blocks("text").alias("blocks")).toPandas().drop_duplicates("key").sort_values("key")
    first = found[found.groupby("label").cumcount() % 2 == 0]
    good, bad = (_dictionary(first.blocks[first.label == c], size) for c in (1, 0))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: size_features(t, good, bad))

    measured = sample.select("key", "label", features("text").alias("x")).toPandas().sort_values("key")
    held = measured[~measured.key.isin(first.key)]
    return QualityModel(good, bad, _logistic(np.array(held.x.tolist()).reshape(-1, 4), held.label.to_numpy(float)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a whole text is good. Null and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([size_features(t, model.good, model.bad) for t in texts]).reshape(-1, 4)
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))))

    return score(text)
