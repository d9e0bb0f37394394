"""Near-duplicate documents: minhash banding, exact verification and connected components.

1. A document is the set of its word shingles. Equal sets are collapsed first, by aggregation, so a
   text copied a million times is one member from here on.
2. Each set gets 80 universal hash minima. Sets that agree in all 4 minima of one of 20 bands share a
   bucket; a pair of similarity 0.85 shares none with probability 4e-7.
3. In each bucket, every member is compared with one centre: by signature, then by the full sets.
   Confirmed links give a first set of components, which joins most of a large group of near copies
   at a cost linear in its size.
4. Similarity isn't transitive, so members that their centre doesn't accept may still link to others.
   In buckets that hold several components, the members outside the largest are compared with all
   others, by full sets and in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.components import components
from eventloom.llm.text_hashing import mixed, shingles, text_slices, word_hashes
from eventloom.session import materialize

BANDS, ROWS = 20, 4
_RANDOM = np.random.default_rng(85).integers(0, 2**64, (2, BANDS * ROWS), dtype=np.uint64)
_FACTORS, _SHIFTS = _RANDOM[0] | np.uint64(1), _RANDOM[1]


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted by text, and where each text's set starts."""
    hashes, owner = shingles(*word_hashes(texts), size)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per document: set size, a 128-bit name of its shingle set, its minima and their band hashes."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch[text]):
                sets, starts = shingle_sets(batch[text].tolist()[part], size)
                count, full = np.diff(starts), np.flatnonzero(np.diff(starts))
                at = starts[:-1][full]
                minima = np.zeros((len(count), BANDS * ROWS), np.uint32)
                names = np.zeros((2, len(count)), np.uint64)
                if len(full):
                    for j, (a, b) in enumerate(zip(_FACTORS, _SHIFTS)):
                        minima[full, j] = np.minimum.reduceat(sets * a + b, at) >> np.uint64(32)
                    names[0, full] = np.add.reduceat(sets, at)
                    names[1, full] = np.add.reduceat(mixed(sets), at)
                bands = np.zeros((len(count), BANDS), np.uint64)
                for band in range(BANDS):
                    bands[:, band] = band
                    for j in range(band * ROWS, (band + 1) * ROWS):
                        bands[:, band] = mixed(bands[:, band] * np.uint64(31) + minima[:, j])
                yield pd.DataFrame({
                    "id": batch[key][part], "n_shingles": count, "name_a": names[0].view(np.int64), "name_b": names[1].view(np.int64),
                    "minima": [m.tobytes() for m in minima], "bands": list(bands.view(np.int64)),
                })

    columns = "n_shingles long, name_a long, name_b long, minima binary, bands array<long>"
    return docs.select(key, text).mapInPandas(sign, f"id {dict(docs.dtypes)[key]}, {columns}")


def _sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch[text]):
                sets, starts = shingle_sets(batch[text].tolist()[part], size)
                yield pd.DataFrame({"id": batch[key][part], "shingles": np.split(sets.view(np.int64), starts[1:-1])})

    return docs.select(key, text).mapInPandas(build, f"id {dict(docs.dtypes)[key]}, shingles array<long>")


def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    minima = [np.frombuffer(b"".join(x), np.uint32).reshape(-1, BANDS * ROWS) for x in (a, b)]
    return pd.Series((minima[0] == minima[1]).mean(1))


def _links_within(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For each set on the left and each other component on the right, one confirmed link if there is any."""
    found: list[tuple] = []
    if len(left) and len(right):
        sizes = right.shingles.map(len).to_numpy()
        everything = np.concatenate(right.shingles.to_numpy())
        order = np.argsort(everything, kind="stable")
        everything, owner = everything[order], np.repeat(np.arange(len(right)), sizes)[order]
        ids, groups = right.id.to_numpy(), right.component.to_numpy()
        for one, group, shingles_ in zip(left.id, left.component, left.shingles):
            first, after = np.searchsorted(everything, shingles_, "left"), np.searchsorted(everything, shingles_, "right")
            count = after - first
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared = np.bincount(owner[at], minlength=len(right))
            linked = np.flatnonzero((100 * shared >= percent * (sizes + len(shingles_) - shared)) & (groups != group))
            found += [(one, ids[linked[i]]) for i in np.unique(groups[linked], return_index=True)[1]]
    return pd.DataFrame(found, columns=["a", "b"])


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80, block: int = 1000
) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets of ``size``-word shingles share at least ``percent`` percent
    of their union. A component is named by its smallest id, whose document is kept. Words are parted
    by white space, A-Z count as lower case; a text with fewer words is one shingle. Documents without
    words, null texts among them, are linked with nothing, and neither are those without an id. Rows
    repeated with their id have the same component. Other columns are ignored.
    """
    kind = dict(docs.dtypes)[key]
    name = ["n_shingles", "name_a", "name_b"]
    signed = materialize(signatures(docs, key, text, size))
    distinct = signed.where("n_shingles > 0 and id is not null").groupBy(*name).agg(F.min("id").alias("id"), F.first("minima").alias("minima"), F.first("bands").alias("bands"))
    distinct = materialize(distinct)

    banded = distinct.select("id", F.explode("bands").alias("bucket"))
    # The centre is the member with the smallest hash, mostly the same one in all bands of a group.
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("id", F.xxhash64("id")).alias("centre")).where("n > 1")
    members = materialize(banded.join(buckets, "bucket"))
    near = members.where("id <> centre").select("id", "centre").distinct()
    minima = distinct.select("id", "minima")
    near = near.join(minima, "id").join(minima.select(F.col("id").alias("centre"), F.col("minima").alias("of_centre")), "centre")
    # Six standard deviations of an estimate from 80 minima below the threshold: this loses fewer pairs than banding.
    least = percent / 100 - 6 * (percent / 100 * (1 - percent / 100) / (BANDS * ROWS)) ** 0.5
    near = materialize(near.where(F.pandas_udf(_agreement, "double")("minima", "of_centre") >= least).select("id", "centre"))

    wanted = near.select("id").union(near.select("centre")).union(members.where("n > 2").select("id")).distinct()
    sets = materialize(_sets(docs.join(wanted.withColumnRenamed("id", key), key, "left_semi"), key, text, size))
    pairs = near.join(sets, "id").join(sets.select(F.col("id").alias("centre"), F.col("shingles").alias("of_centre")), "centre")
    shared = F.size(F.array_intersect("shingles", "of_centre"))
    union = F.size("shingles") + F.size("of_centre") - shared
    links = materialize(pairs.where(100 * shared >= percent * union).select(F.col("id").alias("a"), F.col("centre").alias("b")))

    first = components(links)
    grouped = members.where("n > 2").select("bucket", "id").join(first.withColumnRenamed("node", "id"), "id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "id"))
    parts = grouped.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    open_ = parts.groupBy("bucket").agg(F.max_by("component", "size").alias("largest"), F.max("size").alias("most"), F.sum("size").alias("all"), F.count("*").alias("n")).where("n > 1")
    grouped = grouped.join(open_, "bucket").join(sets, "id")
    blocks = lambda n: F.ceil(F.col(n) / block).cast("int") if isinstance(n, str) else F.ceil(n / block).cast("int")
    deal = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    n_left, n_right = blocks(F.col("all") - F.col("most")), blocks("all")
    # Aliases tell the two sides of the co-grouping apart, as both come from one table.
    rest = grouped.where("component <> largest").select(*(F.col(c).alias(c) for c in grouped.columns))
    rest = rest.select("bucket", deal(n_left).alias("i"), F.explode(F.sequence(F.lit(0), n_right - 1)).alias("j"), "id", "component", "shingles")
    every = grouped.select("bucket", F.explode(F.sequence(F.lit(0), n_left - 1)).alias("i"), deal(n_right).alias("j"), "id", "component", "shingles")
    more = rest.groupBy("bucket", "i", "j").cogroup(every.groupBy("bucket", "i", "j"))
    more = more.applyInPandas(lambda a, b: _links_within(a, b, percent), f"a {kind}, b {kind}")

    final = components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    named = distinct.join(final.withColumnRenamed("node", "id"), "id", "left").select(*name, F.coalesce("component", "id").alias("component_id"))
    out = signed.select("id", *name).join(named, name, "left")
    out = out.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
