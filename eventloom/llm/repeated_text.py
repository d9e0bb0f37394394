"""Removing every stretch of text that also occurs elsewhere, byte by byte.

A byte goes if some string of ``length`` bytes that covers it also starts at another place, in the
same or another document. The strings starting at all positions are the suffixes of the texts, cut
off at ``length`` bytes; they are put into buckets, and suffixes are compared only within a bucket.

* The bucket of a suffix is named by its anchor: the place within its first ``length`` bytes where
  the hash of a 32-byte string is smallest. Equal suffixes have equal anchors at equal distances, so
  they always meet. Neighbouring suffixes mostly share an anchor and form a run, which is one row:
  about one for 180 bytes of text.
* The strings on either side of an anchor, over half of ``length``, are part of the bucket's name, so
  that text that occurs once is alone in its bucket and is never looked at again.
* Runs with equal text are repeated as a whole. Only buckets with runs that differ in part, which are
  those at the edges of repeated passages, have their suffixes compared: in blocks of
  neighbours by the string that all of a block share, then one by one where that string is repeated.

All comparisons are aggregations of 64-bit digests. No task ever holds all copies of a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.text_hashing import Digests, mixed, text_slices
from eventloom.session import fresh_dir, stored

GRAM = 32
STEP = 16  # suffixes in a block
PIECE = 1 << 21  # bytes hashed at a time


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from minima of doubling widths."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def _pieces(texts: list[str | None], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of several texts end to end, about ``PIECE`` at a time: bytes; text, place there and place here of each part.

    A text longer than a piece comes in parts that overlap, so that each suffix is whole in one part.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        for begin in range(0, max(0, len(raw) - length + 1), PIECE):
            parts.append((i, begin, raw[begin : begin + PIECE + length - 1]))
            size += len(parts[-1][2])
            if size >= PIECE:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts):
    sizes = np.array([len(p[2]) for p in parts])
    return np.frombuffer(b"".join(p[2] for p in parts), np.uint8), np.array([p[0] for p in parts]), np.array([p[1] for p in parts]), np.concatenate(([0], np.cumsum(sizes)))


def suffix_runs(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Runs of neighbouring suffixes with one anchor: bucket, digest of their text, document, first place, count, distance to the anchor."""
    half = (length - GRAM) // 2

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch[key].to_numpy()
            for data, owner, begin, edge in _pieces(batch[text].tolist(), length):
                digests = Digests(data)
                at = np.arange(len(data) - GRAM + 1)
                # The leftmost of equal hashes is the anchor.
                order = (digests.of(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
                anchor = (_sliding_minimum(order, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                start = np.arange(len(anchor))
                part = np.searchsorted(edge, start, "right") - 1
                whole = start + length <= edge[part + 1]
                left = anchor - start > half
                new = np.ones(len(start), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (left[1:] != left[:-1]) | (part[1:] != part[:-1])
                first = np.flatnonzero(new & whole)
                # Suffixes that run over the end of a part come last in it, so they only shorten its last run.
                bounds = np.concatenate((np.flatnonzero(new), [len(start)]))
                last = np.minimum(bounds[np.searchsorted(bounds, first, "right")], edge[part[first] + 1] - length + 1)
                a, is_left = anchor[first], left[first]
                bucket = digests.of(np.where(is_left, a - half, a), np.where(is_left, a + GRAM, a + length - half))
                content = digests.of(first, last + length - 1) + mixed((a - first).astype(np.uint64))
                where = part[first]
                yield pd.DataFrame({
                    "bucket": (bucket ^ is_left.astype(np.uint64)).view(np.int64), "content": content.view(np.int64), "id": ids[owner[where]],
                    "start": begin[where] + first - edge[where], "n": last - first, "ahead": a - first,
                })

    return docs.select(key, text).mapInPandas(runs, f"bucket long, content long, id {dict(docs.dtypes)[key]}, start long, n int, ahead int")


def _suffix_blocks(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """The suffixes in ``runs`` of each document, in blocks of up to ``STEP`` neighbours.

    Per block: a digest of the string that all its suffixes share, document, first place, whether the
    suffixes are in question, and their digests. Blocks are cut at fixed distances to the anchor, so
    equal suffixes lie in blocks that share the same string.
    """
    half = (length - GRAM) // 2

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, rows = {c: [] for c in ("shared", "id", "start", "open", "digests")}, 0
        for batch in batches:
            for doc, value, runs in zip(batch[key], batch[text], batch["runs"]):
                known = Digests(np.frombuffer(value.encode("utf-8", "surrogatepass"), np.uint8))
                start, n, ahead = (np.array([run[c] for run in runs]) for c in ("start", "n", "ahead"))
                at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                anchor, run = np.repeat(start + ahead, n), np.repeat(np.arange(len(n)), n)
                nearest = (anchor - at - half - 1) // STEP * STEP + half + 1  # the distance at which the block ends
                first = np.flatnonzero(np.concatenate(([True], (nearest[1:] != nearest[:-1]) | (run[1:] != run[:-1]))))
                begin = anchor[first] - nearest[first]
                out["shared"].append(known.of(begin, begin + length - STEP + 1).view(np.int64))
                out["id"].append(np.full(len(first), doc))
                out["start"].append(at[first])
                out["open"].append(np.array([run["open"] for run in runs])[run[first]])
                out["digests"] += np.split(known.of(at, at + length).view(np.int64), first[1:])
                rows += len(at)
                if rows >= 500_000:
                    yield _frame(out)
                    out, rows = {c: [] for c in out}, 0
        if rows:
            yield _frame(out)

    def _frame(out: dict[str, list]) -> pd.DataFrame:
        return pd.DataFrame({c: v if c == "digests" else np.concatenate(v) for c, v in out.items()})

    columns = f"shared long, id {dict(docs.dtypes)[key]}, start long, open boolean, digests array<long>"
    return docs.select(key, text, "runs").mapInPandas(blocks, columns)


def _cut(text: str | None, runs, length: int) -> tuple[int, int, int, str, str]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    change = np.zeros(len(raw) + 1, np.int64)
    for run in runs if runs is not None else ():
        change[run["start"]] += 1
        change[run["start"] + run["n"] + length - 1] -= 1
    gone = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
    return len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, texts: bool = True) -> DataFrame:
    """Per document: ``id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and, if ``texts``, what is left.

    Strings are judged on the input, not on what is left of it. Null and short texts lose nothing and
    null counts as empty. Ids name documents: rows repeated with their id are copies of each other.
    The digest is that of the remaining bytes; a character cut in half is missing from the text left.
    """
    kind = dict(docs.dtypes)[key]
    # Written as tables, whose columns of numbers take a fraction of the room that rows would.
    keep = lambda rows: stored(rows, fresh_dir(docs.sparkSession, "repeated-text"))
    runs = keep(suffix_runs(docs, key, text, length))
    contents = runs.groupBy("bucket", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "n", "ahead")).alias("run"))
    contents = keep(contents)
    # Buckets with different contents, one of them single: parts of these may be repeated.
    mixed_ = contents.groupBy("bucket").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).where("kinds > 1 and least = 1")
    partly = contents.join(mixed_, "bucket").select("run.*", (F.col("copies") == 1).alias("open"))
    partly = partly.groupBy("id").agg(F.collect_list(F.struct("start", "n", "ahead", "open")).alias("runs")).withColumnRenamed("id", key)
    blocks = keep(_suffix_blocks(docs.select(key, text).join(partly, key), key, text, length))
    # A suffix can only be repeated if what its block shares is; that leaves few blocks to take apart.
    again = blocks.groupBy("shared").agg(F.count("*").alias("times")).where("times > 1")
    suffixes = blocks.join(again, "shared", "left_semi").select("id", "start", "open", F.posexplode("digests").alias("i", "digest"))
    suffixes = keep(suffixes.select("digest", "id", (F.col("start") + F.col("i")).alias("start"), "open"))
    twice = suffixes.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1")
    single = suffixes.where("open").join(twice, "digest", "left_semi").select("id", "start", F.lit(1).alias("n"))

    copied = runs.join(contents.where("copies > 1").select("bucket", "content"), ["bucket", "content"], "left_semi").select("id", "start", "n")
    gone = copied.union(single).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs")).withColumnRenamed("id", "_id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch[text]):
                rows = [_cut(t, r, length) for t, r in zip(batch[text].iloc[part], batch["runs"].iloc[part])]
                out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])
                out.insert(0, "id", batch[key].to_numpy()[part])
                yield out if texts else out.drop(columns="text")

    both = docs.select(key, text).join(gone, F.col(key).eqNullSafe(F.col("_id")), "left").select(key, text, "runs")
    return both.mapInPandas(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * texts)
