"""Groups of texts with similar n-grams, found by trees over counts.

The n-grams of a text are a set of tokens. Equal sets are collapsed first.

1. Tokens are hashed into groups, about one for every five tokens. Two sets that are similar enough
   differ in few tokens, so some of their groups must be equal. Texts meet only where one of their
   rarest groups is equal, so that no tree has to hold texts that can't be similar.
2. Of texts that meet, each is compared with one centre. This connects most of a large family.
3. Where several components still meet, counts of tokens in 32 groups are the points of an R-tree.
   Two texts share at most the sum of the smaller count in each group, and a node of the tree has the
   largest counts below it. What can't be similar by this bound is left out, and so is what belongs to
   the same component already.
4. Many more groups, about one for each token, are counted modulo two, one bit each. Two sets differ in
   at least as many tokens as bits. The few pairs that pass both bounds are decided by the whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.components import components
from eventloom.llm.near_duplicates import shingle_sets
from eventloom.llm.text_hashing import mixed, text_slices
from eventloom.session import fresh_dir, materialize, stored

COUNTS = 32  # groups of the points in a tree
FAN = 16  # children of a node
SMALL = 64  # in sets below this size, every token is a group of its own
BITS = 1 << 26  # of a bitmap of ids
SLOTS = 1 << 16  # groups are ordered by how often their slot occurs


def _changed(size: np.ndarray, percent: int) -> np.ndarray:
    """The most tokens in which a set of this size and a similar one can differ."""
    return (100 - percent) * (size + 100 * size // percent) // (100 + percent)


def _groups(sets: np.ndarray, owner: np.ndarray, level: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A name for each group of each set, from all of its tokens, and the set's number.

    ``level`` is the bit length of a set's size. All sets of a level are divided in the same way, into
    more groups than any two similar ones can differ in.
    """
    if not len(sets):
        return sets, owner
    many = 8 + _changed(1 << level, percent) * 23 // 20
    group = np.where(level[owner] > SMALL.bit_length() - 1, mixed(sets + np.uint64(1)) % many.astype(np.uint64)[owner], sets)
    order = np.lexsort((group, owner))
    group, owner = group[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], (group[1:] != group[:-1]) | (owner[1:] != owner[:-1]))))
    total = np.add.reduceat(sets[order], first)
    return mixed(total * np.uint64(31) + level.astype(np.uint64)[owner[first]]), owner[first]


def _parities(sets: np.ndarray, owner: np.ndarray, size: np.ndarray) -> list[bytes]:
    """Per set, whether each group has an odd number of tokens: one bit for each of 64 groups or more.

    The number of groups is the power of two that the size calls for.
    """
    bits = np.int64(1) << np.maximum(6, np.ceil(np.log2(np.maximum(size, 1)))).astype(np.int64)
    starts = np.cumsum(np.concatenate(([0], bits)))
    places = starts[:-1][owner] + (sets & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(places, minlength=starts[-1]) & 1 == 1).tobytes()
    return [packed[a:b] for a, b in zip(starts[:-1] // 8, starts[1:] // 8)]


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of sets given by their parities: the least number of tokens that only one of them has."""
    widths = np.array([[len(x), len(y)] for x, y in zip(a, b)], np.int64).reshape(-1, 2) // 8
    out = np.zeros(len(a), np.int64)
    for pair in np.unique(widths, axis=0):
        at = np.flatnonzero((widths == pair).all(1))
        # Halves of a larger number of groups add up to the groups of the smaller number.
        x, y = (
            np.bitwise_xor.reduce(np.frombuffer(b"".join(side[at]), np.uint64).reshape(len(at), -1, pair.min()), axis=1) for side in (a, b)
        )
        out[at] = np.bitwise_count(x ^ y).sum(1)
    return out


def describe(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per text: ``n_shingles``, a 128-bit name of its set, its ``point``, its ``parity`` and the names of its ``groups``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch[text]):
                sets, starts = shingle_sets(batch[text].tolist()[part], words)
                size = np.diff(starts)
                owner = np.repeat(np.arange(len(size)), size)
                points = np.bincount(owner * COUNTS + (sets % np.uint64(COUNTS)).astype(np.int64), minlength=len(size) * COUNTS).reshape(-1, COUNTS)
                names = np.zeros((2, len(size)), np.uint64)
                np.add.at(names[0], owner, sets)
                np.add.at(names[1], owner, mixed(sets))
                level = np.ceil(np.log2(size + 1)).astype(np.int64)
                # A set close to the next level may be similar to sets there.
                upper = np.flatnonzero(100 * size // percent >= 1 << level)
                near = np.isin(owner, upper)
                found = [_groups(sets, owner, level, percent), _groups(sets[near], owner[near], level + 1, percent)]
                groups, owners = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(owners, kind="stable")
                yield pd.DataFrame({
                    "id": batch[key][part], "n_shingles": size, "name_a": names[0].view(np.int64), "name_b": names[1].view(np.int64),
                    "point": [p.astype(np.int32).tobytes() for p in points],
                    "parity": _parities(sets, owner, size),
                    "own": np.bincount(found[0][1], minlength=len(size)),
                    "groups": np.split(groups[order].view(np.int64), np.searchsorted(owners[order], np.arange(1, len(size)))),
                })

    columns = "n_shingles long, name_a long, name_b long, point binary, parity binary, own int, groups array<long>"
    return docs.select(key, text).mapInPandas(measure, f"id {dict(docs.dtypes)[key]}, {columns}")


def _rarest(distinct: DataFrame, percent: int) -> DataFrame:
    """``(id, bucket)``: for each level one group more than may be changed, those in the rarest slots."""
    slots = distinct.select(F.explode("groups").alias("g")).groupBy(F.pmod("g", F.lit(SLOTS)).cast("int").alias("slot")).count().toPandas()
    often = np.zeros(SLOTS, np.int64)
    often[slots["slot"]] = slots["count"]
    shared = distinct.sparkSession.sparkContext.broadcast(often)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = []
            for size, own, groups in zip(batch.n_shingles, batch.own, batch.groups):
                parts = []
                for part in (groups[:own], groups[own:]):
                    most = _changed(size, percent) + 1
                    parts.append(part[np.lexsort((part, shared.value[part % SLOTS]))[:most]])
                chosen.append(np.concatenate(parts))
            yield pd.DataFrame({"id": batch.id, "chosen": chosen})

    chosen = distinct.select("id", "n_shingles", "own", "groups").mapInPandas(choose, f"id {dict(distinct.dtypes)['id']}, chosen array<long>")
    return chosen.select("id", F.explode("chosen").alias("bucket"))


class CountTree:
    """An R-tree over counts. Each node has the largest counts and the smallest size below it."""

    def __init__(self, points: np.ndarray, labels: np.ndarray):
        sizes = points.sum(1)
        self.order = np.lexsort((*points.T[:2], labels, sizes))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FAN:
            high, low = self.levels[-1]
            first = np.arange(0, len(high), FAN)
            self.levels.append((np.maximum.reduceat(high, first), np.minimum.reduceat(low, first)))

    def similar(self, point: np.ndarray, percent: int) -> np.ndarray:
        """The points that may share ``percent`` percent of all tokens with ``point``."""
        nodes, size = np.arange(len(self.levels[-1][0])), point.sum()
        for depth in range(len(self.levels) - 1, -1, -1):
            high, low = self.levels[depth]
            most = np.minimum(high[nodes], point).sum(1)
            nodes = nodes[100 * most >= percent * (size + np.maximum(0, low[nodes] - most))]
            if depth:
                nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def _points(rows: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.int32).reshape(-1, COUNTS)


def _enough(both_sizes: np.ndarray, shared: np.ndarray, percent: int) -> np.ndarray:
    """Whether ``shared`` tokens are ``percent`` percent of the union of two sets with these sizes together."""
    return 100 * shared >= percent * (both_sizes - shared)


def _candidates(rows: pd.DataFrame, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each ``asked`` row with the other rows of a task that may be similar and belong to other components."""
    asked, groups, points = rows.asked.to_numpy(), rows.component.to_numpy(), _points(rows.point)
    parities, sizes = rows.parity.to_numpy(), points.sum(1)
    right = np.flatnonzero(~asked)
    tree = CountTree(points[right], pd.factorize(groups[right])[0])
    for i in np.flatnonzero(asked):
        found = right[tree.similar(points[i], percent)]
        found = found[groups[found] != groups[i]]
        both = sizes[i] + sizes[found]
        yield i, found[_enough(both, (both - _differing(np.repeat(parities[i : i + 1], len(found)), parities[found])) / 2, percent)]


def _undecided(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Only the rows that have a candidate or are one."""
    left = np.zeros(len(rows), bool)
    for i, found in _candidates(rows, percent):
        left[i] |= len(found) > 0
        left[found] = True
    return rows[left]


def _links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links from the ``asked`` texts to other components among the rest, as few as connect them all."""
    ids, sets, groups = rows.id.to_numpy(), rows.shingles.to_numpy(), pd.factorize(rows.component)[0]
    joined, found = np.arange(len(rows)), []
    for i, others in _candidates(rows, percent):
        for j in others:
            if joined[groups[i]] != joined[groups[j]]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    found.append((ids[i], ids[j]))
                    joined[joined == joined[groups[j]]] = joined[groups[i]]
    return pd.DataFrame(found, columns=["a", "b"], dtype=object)


def _by_task(rows: DataFrame, work: Callable[[pd.DataFrame, int], pd.DataFrame], percent: int, schema: str) -> DataFrame:
    """What ``work`` makes of all rows with the same ``task``. Small tasks share a partition, and one is held at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            names, found = batch.task.to_numpy(), []
            starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(batch)]
            for a, b in zip(starts, starts[1:]):
                if held and held[0].task.iloc[0] != names[a]:
                    found.append(work(pd.concat(held), percent))
                    held = []
                held.append(batch.iloc[a:b])
            found = [f for f in found if len(f)]
            if found:
                yield pd.concat(found)
        if held:
            yield work(pd.concat(held), percent)

    return rows.repartition("task").sortWithinPartitions("task").mapInPandas(run, schema)


def _may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether neither bound rules out that two texts, given by ``point`` and ``parity``, are similar."""

    @F.pandas_udf("boolean")
    def bound(point_a: pd.Series, parity_a: pd.Series, point_b: pd.Series, parity_b: pd.Series) -> pd.Series:
        a, b = _points(point_a), _points(point_b)
        both = a.sum(1) + b.sum(1)
        differing = _differing(parity_a.to_numpy(), parity_b.to_numpy())
        return pd.Series(_enough(both, np.minimum(np.minimum(a, b).sum(1), (both - differing) / 2), percent))

    return bound(a["point"], a["parity"], b["point"], b["parity"])


def _probably_in(rows: DataFrame, key: str, wanted: DataFrame) -> Column:
    """False for nearly all rows whose key isn't among the ids of ``wanted``, true for all others.

    The ids are hashed into a bitmap of fixed size, 8 MB for any number of them.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(BITS)).cast("long") + 1
    parts = wanted.select(slot("id").alias("s")).groupBy(F.bitmap_bucket_number("s").alias("part"))
    bitmap = np.zeros((BITS >> 15, 4096), np.uint8)
    for part, bits in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("s"))).toLocalIterator():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @F.pandas_udf("boolean")
    def found(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy() - 1
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return found(slot(key))


def _sets(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch[text]):
                sets, starts = shingle_sets(batch[text].tolist()[part], words)
                yield pd.DataFrame({"id": batch[key][part], "shingles": np.split(sets.view(np.int64), starts[1:-1])})

    return docs.select(key, text).mapInPandas(build, f"id {dict(docs.dtypes)[key]}, shingles array<long>")


def similar_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85, block: int = 2000) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every text.

    Texts are linked if their sets of n-grams of ``words`` words share at least ``percent`` percent of
    their union. A component is named by its smallest id. Words are parted by white space, A-Z count as
    lower case; a text with fewer words is one n-gram. Texts without words, null ones among them, and
    rows without an id are linked with nothing. Repeated rows share their component.
    """
    kind = dict(docs.dtypes)[key]
    name = ["n_shingles", "name_a", "name_b"]
    # Written as tables, whose columns of numbers take a fraction of the room that rows would.
    keep = lambda rows: stored(rows, fresh_dir(docs.sparkSession, "similar-sets"))
    found = keep(describe(docs, key, text, words, percent))
    firsts = [F.first(c).alias(c) for c in ("point", "parity", "own", "groups")]
    distinct = keep(found.where("n_shingles > 0 and id is not null").groupBy(*name).agg(F.min("id").alias("id"), *firsts))

    # Most groups belong to a single text. They are dealt once, both to be counted and to be left out.
    met = _rarest(distinct, percent).repartition("bucket")
    members = keep(met.join(met.groupBy("bucket").count().where("count > 1"), "bucket", "left_semi"))
    same = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")]
    buckets = members.groupBy("bucket").agg(*same, F.min_by("id", F.xxhash64("id")).alias("centre"))
    # A family meets in many buckets; those with the same members count once.
    buckets = buckets.groupBy("n", "x", "y").agg(F.min(F.struct("bucket", "centre")).alias("b")).select("n", "b.*")
    members = materialize(members.join(buckets, "bucket"))

    points = distinct.select("id", F.struct("point", "parity").alias("counts"))
    near = members.where("id <> centre").select("id", "centre").distinct()
    near = near.join(points, "id").join(points.select(F.col("id").alias("centre"), F.col("counts").alias("of_centre")), "centre")
    near = materialize(near.where(_may_be_similar(F.col("counts"), F.col("of_centre"), percent)).select("id", "centre"))

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = materialize(ids.distinct())
        likely = docs.select(key, text).where(_probably_in(docs, key, wanted))  # so that few texts are shuffled
        return materialize(_sets(likely.join(wanted.withColumnRenamed("id", key), key, "left_semi"), key, text, words))

    sets = sets_of(near.select("id").union(near.select("centre")))
    pairs = near.join(sets, "id").join(sets.select(F.col("id").alias("centre"), F.col("shingles").alias("of_centre")), "centre")
    both = F.size(F.array_intersect("shingles", "of_centre"))
    similar = 100 * both >= percent * (F.size("shingles") + F.size("of_centre") - both)
    links = materialize(pairs.where(similar).select(F.col("id").alias("a"), F.col("centre").alias("b")))

    first = components(links)
    grouped = members.where("n > 2").select("bucket", "id").join(first.withColumnRenamed("node", "id"), "id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "id"))
    parts = grouped.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    open_ = parts.groupBy("bucket").agg(F.max_by("component", "size").alias("largest"), F.max("size").alias("most"), F.sum("size").alias("all"), F.count("*").alias("n")).where("n > 1")
    open_ = open_.withColumn("left", F.ceil((F.col("all") - F.col("most")) / block).cast("int")).withColumn("right", F.ceil(F.col("all") / block).cast("int"))
    grouped = grouped.join(open_, "bucket").join(points, "id")
    # A task compares a block of texts outside the largest component with a block of all texts of a bucket.
    deal, every = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["id", "component", "counts.point", "counts.parity"]
    asked = grouped.where("component <> largest").select("bucket", deal("left").alias("i"), every("right").alias("j"), F.lit(True).alias("asked"), *columns)
    whole = grouped.select("bucket", every("left").alias("i"), deal("right").alias("j"), F.lit(False).alias("asked"), *columns)
    tasks = asked.unionByName(whole).withColumn("task", F.xxhash64("bucket", "i", "j")).select("task", "asked", "id", "component", "point", "parity")
    # Whole sets are sent only for texts that their counts leave undecided.
    tasks = materialize(_by_task(tasks, _undecided, percent, f"task long, asked boolean, id {kind}, component {kind}, point binary, parity binary"))
    more = _by_task(tasks.join(sets_of(tasks.select("id")), "id"), _links, percent, f"a {kind}, b {kind}")

    final = components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    named = distinct.join(final.withColumnRenamed("node", "id"), "id", "left").select(*name, F.coalesce("component", "id").alias("component_id"))
    out = found.select("id", *name).join(named, name, "left")
    return out.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
