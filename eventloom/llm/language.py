"""Language identification in two steps: the language family, then the language within it.

A text's features are frequencies of hashed byte trigrams. Linear support vector machines, one per
family, pick the family. Languages of one family resemble each other, so each pair of them has a
machine of its own, and the language that wins most of its duels is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.sampling import per_class
from eventloom.llm.text_hashing import text_slices

FEATURES = 2048
UNKNOWN = "und"

#: ISO 639-1 codes by family. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


@dataclass
class LanguageModel:
    families: list[str]
    languages: dict[str, list[str]]  # by family
    family_weights: np.ndarray  # a row per family
    duels: dict[tuple[str, str], np.ndarray]  # positive margins favour the first language


def trigram_features(texts: Sequence[str]) -> np.ndarray:
    """A row per text: square roots of the shares of its hashed byte trigrams, and a constant."""
    out = np.zeros((len(texts), FEATURES + 1), np.float32)
    out[:, -1] = 1
    for i, text in enumerate(texts):
        data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        code = (data[:-2] << 16) + (data[1:-1] << 8) + data[2:]
        counts = np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
        out[i, :-1] = np.sqrt(counts / max(1, len(code)))
    return out


def linear_machine(x: np.ndarray, positive: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights that minimise the squared hinge loss, both classes weighing the same (accelerated gradient)."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (weight * sign * slack))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = 400) -> LanguageModel:
    """Fit on about ``most`` documents per language; their features, 8 KB each, go through the driver."""
    rows = per_class(docs.select(key, text, lang).where(F.col(text).rlike(r"\p{L}")), lang, key, most)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part in text_slices(b[text]):
                yield pd.DataFrame({"key": b[key][part], "lang": b[lang][part], "x": [r.tobytes() for r in trigram_features(b[text].tolist()[part])]})

    kind = dict(docs.dtypes)[key]
    found = rows.mapInPandas(features, f"key {kind}, lang string, x binary").toPandas().sort_values("key")
    x = np.frombuffer(b"".join(found.x), np.float32).reshape(-1, FEATURES + 1)
    family = found.lang.map(lambda code: _FAMILY_OF.get(code, code)).to_numpy(str)
    labels = found.lang.to_numpy(str)
    families = sorted(set(family))
    languages = {f: sorted(set(labels[family == f])) for f in families}
    duels = {}
    for pair in (p for f in families for p in combinations(languages[f], 2)):
        own = np.isin(labels, pair)
        duels[pair] = linear_machine(x[own], labels[own] == pair[0])
    weights = [linear_machine(x, family == f) for f in families] if len(families) > 1 else [np.zeros(FEATURES + 1)] * len(families)
    return LanguageModel(families, languages, np.array(weights, np.float32), duels)


def _predict(model: LanguageModel, texts: list[str]) -> Iterator[tuple[str, float]]:
    x = trigram_features(texts)
    by_family = x @ model.family_weights.T
    sure = lambda margin: 1 / (1 + np.exp(-3 * np.clip(margin, -9, 9)))
    margins = {pair: x @ w for pair, w in model.duels.items()}
    for i, f in enumerate(by_family.argmax(1)):
        rivals = model.languages[model.families[f]]
        won = {a: [margins[a, b][i] if a < b else -margins[b, a][i] for b in rivals if a != b] for a in rivals}
        best = max(rivals, key=lambda a: (sum(m > 0 for m in won[a]), sum(won[a])))
        yield best, float((sure(by_family[i, f]) if len(model.families) > 1 else 1.0) * min([1.0, *map(sure, won[best])]))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred, score>`` for whole texts of any length.

    Null texts, texts without a letter, and all texts if the model has seen no language, get ``und``
    and score 0. Equal texts get equal predictions.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = [(UNKNOWN, 0.0)] * len(texts)
        known = [i for i, t in enumerate(texts) if t and model.families and any(map(str.isalpha, t))]
        for part in text_slices([texts.iloc[i] for i in known]):
            for i, found in zip(known[part], _predict(model, [texts.iloc[i] for i in known[part]])):
                out[i] = found
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict(text)
