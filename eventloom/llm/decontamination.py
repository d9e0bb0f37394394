"""Finding short benchmark items inside long documents by containment of their word shingles.

An item is found in a document that holds at least ``share`` of the item's shingles. Items are
partitioned by size. Each size class has a minhash sketch just long enough that no item can be found
without one of its sketched shingles: its smallest hashes, one more than the shingles that may be
missing. Documents sharing a sketched shingle are candidates, and the whole sets decide.

The documents are read once. A bitmap of fixed size passes the few shingles that an item may have;
only those are joined with the items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.text_hashing import PUNCTUATION, shingles, text_slices, word_hashes
from eventloom.session import materialize

SLOTS = 1 << 24  # bits of the bitmap: 2 MB for any number of items
WORDS = 5


def _lower_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([t and t.lower() for t in texts], PUNCTUATION)


def item_shingles(items: DataFrame, key: str, text: str) -> DataFrame:
    """Per item with words: distinct shingles of five words, or the only one of all its words if it has fewer."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, value in zip(batch[key], batch[text]):
                words, starts = _lower_words([value])
                if len(words):
                    size = min(WORDS, len(words))
                    rows.append((item, size, np.unique(shingles(words, starts, size)[0]).view(np.int64)))
            yield pd.DataFrame(rows, columns=["item", "words", "shingles"], dtype=object)

    return items.select(key, text).mapInPandas(build, f"item {dict(items.dtypes)[key]}, words int, shingles array<long>")


def _sketch_size(n_shingles: F.Column, share: float) -> F.Column:
    """One more than may be missing from the largest item of a size class; classes are powers of two."""
    largest = F.pow(F.lit(2.0), F.floor(F.log2(n_shingles)) + 1) - 1
    return (F.floor(F.round(largest * (1 - share), 6)) + 1).cast("int")


def find_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", share: float = 0.8
) -> DataFrame:
    """``(doc, item, n_shingles, n_shared, containment)`` for each item found in each document.

    Words are runs of letters and digits, case ignored. Null and empty texts hold nothing and are
    found nowhere. Repeated rows and ids that occur twice on either side give one row per pair of ids.
    """
    known = materialize(item_shingles(items, item_key, item_text))
    # Both are bounded: five sizes, and as many slots as the bitmap has.
    sizes = sorted(r[0] for r in known.select("words").distinct().collect())
    slots = known.select(F.explode("shingles").alias("s")).select(F.pmod("s", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toPandas()
    bitmap = np.zeros(SLOTS, bool)
    bitmap[slots["slot"].to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bitmap))

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for batch in batches:
            for part in text_slices(batch[text]):
                ids = batch[key].to_numpy()[part]
                words, starts = _lower_words(batch[text].tolist()[part])
                rows = {}
                for size in sizes:
                    hashes, owner = shingles(words, starts, size)
                    slot = hashes.view(np.int64) % SLOTS
                    hit = np.flatnonzero((bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1)
                    for i in np.unique(owner[hit]):
                        rows.setdefault(i, []).append(np.unique(hashes[hit][owner[hit] == i]).view(np.int64))
                yield pd.DataFrame([(ids[i], np.concatenate(v)) for i, v in rows.items()], columns=["doc", "found"], dtype=object)

    found = docs.select(key, text).mapInPandas(possible, f"doc {dict(docs.dtypes)[key]}, found array<long>")
    sized = known.withColumn("n_shingles", F.size("shingles"))
    sketch = F.slice(F.array_sort("shingles"), F.lit(1), _sketch_size(F.col("n_shingles"), share))
    sketches = sized.select("item", F.explode(sketch).alias("hash")).distinct()
    candidates = found.select("doc", "found", F.explode("found").alias("hash")).join(sketches, "hash").select("doc", "found", "item").distinct()
    n_shared = F.size(F.array_intersect("found", "shingles"))
    pairs = candidates.join(sized, "item").withColumn("n_shared", n_shared).where(F.col("n_shared") >= F.round(F.col("n_shingles") * share, 6))
    pairs = pairs.groupBy("doc", "item").agg(F.max("n_shingles").alias("n_shingles"), F.max("n_shared").alias("n_shared"))
    return pairs.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
