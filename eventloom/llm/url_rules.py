"""URL allow and block rules, looked up in a memory-mapped array of sorted 64-bit digests.

A rule is a host and a path prefix, such as ``example.com/en/``. It fits its host and all
subdomains when the URL's path starts with the rule's path; the longest fitting rule decides.

The rule list is stored as two files: records sorted by the xxhash digest of the rule, and the
rules' full text. Spark ships the files to every executor once, where tasks map them into memory
instead of loading them, so all workers of a machine share one copy. A URL is probed with every
pair of host suffix and path prefix whose length some rule has, a whole batch per binary search.
Each hit is compared with the stored text, so a digest collision never decides.
"""

from __future__ import annotations

import os
import posixpath
import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.files import shared
from eventloom.session import fresh_dir

RECORD = np.dtype([("digest", "<u8"), ("start", "<u8"), ("size", "<u4"), ("block", "u1")])
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRules:
    """Names of the shipped files, and the host depths and path lengths that occur among the rules."""

    records: str
    text: str
    max_labels: int
    path_sizes: tuple[int, ...]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path; both empty without ``://`` or for null."""
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def store_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> UrlRules:
    """Write ``(verdict, host, path)`` rules as a digest array and ship it to the executors.

    Of rules repeated with different verdicts, ``block`` holds.
    """
    verdicts: dict[tuple[str, str], bool] = {}
    for verdict, host, path in rules:
        verdicts[host, path] = verdicts.get((host, path), False) or verdict == "block"
    texts = [(host + path).encode() for host, path in verdicts]
    records = np.zeros(len(texts), RECORD)
    records["digest"] = [xxhash.xxh64_intdigest(t) for t in texts]
    records["size"] = [len(t) for t in texts]
    records["start"] = np.cumsum(records["size"], dtype=np.uint64) - records["size"]
    records["block"] = list(verdicts.values())
    folder = fresh_dir(spark, "url-rules")
    files, path = shared(folder)
    files.create_dir(path, recursive=True)
    name = posixpath.basename(folder)
    for kind, content in (("records", np.sort(records, order="digest").tobytes()), ("text", b"".join(texts))):
        with files.open_output_stream(f"{path}/{name}.{kind}") as out:
            out.write(content)
        spark.sparkContext.addFile(f"{folder}/{name}.{kind}")
    return UrlRules(
        f"{name}.records",
        f"{name}.text",
        max((host.count(".") + 1 for host, _ in verdicts), default=0),
        tuple(sorted({len(path) for _, path in verdicts})),
    )


def _mapped(name: str, dtype) -> np.ndarray:
    path = SparkFiles.get(name)
    return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)


def _candidates(host: str, path: str, rules: UrlRules) -> Iterable[str]:
    """Every rule text that could fit: host suffixes at dots, times path prefixes of a size in use."""
    at = len(host)
    for _ in range(rules.max_labels):
        at = host.rfind(".", 0, at) if at > 0 else -1
        for size in rules.path_sizes:
            if size <= len(path):
                yield host[at + 1 :] + path[:size]
        if at < 0:
            return


def match_rules(host: Column, path: Column, rules: UrlRules) -> Column:
    """The longest rule that fits and its verdict, as ``struct<rule, verdict>``; nulls where none fits."""

    @F.pandas_udf("rule string, verdict string")
    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        records, text = _mapped(rules.records, RECORD), _mapped(rules.text, np.uint8)
        rows, probes = [], []
        for row, (h, p) in enumerate(zip(hosts, paths)):
            for probe in _candidates(h, p, rules):
                rows.append(row)
                probes.append(probe.encode())
        digests = np.fromiter((xxhash.xxh64_intdigest(p) for p in probes), np.uint64, len(probes))
        first = np.searchsorted(records["digest"], digests, "left")
        after = np.searchsorted(records["digest"], digests, "right")
        best: list[tuple[int, str | None, str | None]] = [(-1, None, None)] * len(hosts)
        for i in np.flatnonzero(after > first):
            for r in records[first[i] : after[i]]:
                if len(probes[i]) > best[rows[i]][0] and text[r["start"] : r["start"] + r["size"]].tobytes() == probes[i]:
                    best[rows[i]] = (len(probes[i]), probes[i].decode(), "block" if r["block"] else "allow")
        return pd.DataFrame({"rule": [b[1] for b in best], "verdict": [b[2] for b in best]}, dtype=object)

    return match(host, path)


def judge_urls(pages: DataFrame, rules: UrlRules, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; ``default`` where no rule fits.

    Columns of these names are replaced. Null, empty and malformed URLs have an empty host and path,
    which no rule with a host fits. Repeated rows are judged alike; an empty table stays empty.
    """
    host, path = host_and_path(F.col(url))
    out = pages.withColumns({"host": host, "path": path})
    out = out.withColumn("rule", match_rules(F.col("host"), F.col("path"), rules))
    return out.withColumns({"verdict": F.coalesce("rule.verdict", F.lit(default)), "rule": F.col("rule.rule")})
