"""SentencePiece encoding with the n best segmentations, and decoding.

A text is a lattice of vocabulary pieces. A forward Viterbi pass gives every position the best score
of any path that reaches it. These scores are an exact heuristic for an A* search backwards from the
end, which therefore finds the best segmentation first, then the second, and so on.

No piece continues from a letter into the white space after it, so the lattice falls apart there.
The forward pass runs over all different words of a batch at once. It also tells what a word's second
best segmentation would cost; only where that is least can the next best segmentations of a text
differ from the best one, and only those words are searched further.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.llm.text_hashing import Digests, text_slices

SPACE = "▁"
SLICE = 1 << 20  # characters encoded at a time
LONG_WORD = 256  # bytes from which a word is searched alone, so that it doesn't hold up the others

#: What a segmentation scores less than the best one, and its ids as 32-bit integers.
Segmentation = tuple[float, bytes]


@dataclass
class Pieces:
    """Scores and ids of a vocabulary's pieces, by their bytes, and the ids of its 256 byte pieces.

    Pieces are written with plain spaces. The letter that stands for a space in the model's file is a
    letter like any other here, so that texts holding it are restored exactly. ``scores`` also has the
    beginnings of pieces, as None, so that a search knows when to stop.
    """

    scores: dict[bytes, tuple[float, int] | None]
    byte_ids: list[int]
    unknown: float  # of each byte that isn't part of a piece
    texts: list[bytes]

    @cached_property
    def table(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Hash tables of digest, score (NaN: only a beginning) and id. What finds its place taken is in the next one."""
        items = list(self.scores.items())
        flat = np.frombuffer(b"".join(k for k, _ in items), np.uint8)
        ends = np.cumsum([len(k) for k, _ in items])
        digests = Digests(flat).of(np.concatenate(([0], ends[:-1])), ends)
        scores = np.array([v[0] if v else np.nan for _, v in items])
        ids = np.array([v[1] if v else 0 for _, v in items], np.int32)
        out, rest = [], np.arange(len(items))
        while len(rest):
            slots, first = np.unique(_slot(digests[rest], len(out)), return_index=True)
            level = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20), np.zeros(1 << 20, np.int32)
            for column, values in zip(level, (digests, scores, ids)):
                column[slots] = values[rest[first]]
            out.append(level)
            rest = np.delete(rest, first)
        return out


def _slot(digests: np.ndarray, level: int) -> np.ndarray:
    return ((digests >> np.uint64(11 * level)) & np.uint64((1 << 20) - 1)).astype(np.int64)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model that has byte pieces.

    A unigram model's scores are log probabilities and add up. A merge model's scores are ranks, so
    its pieces get the log probabilities of Zipf's law for their rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    raw = {i: model.get_score(i) for i in normal}
    ranked = all(s == round(s) for s in raw.values())
    total = math.log(math.log(size) + 0.58)
    score = (lambda s: -math.log(min(-s, size) + 1) - total) if ranked else float
    texts, scores = [b""] * size, {}
    for i, s in raw.items():
        piece = texts[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        scores[piece] = (score(s), i)
        for end in range(1, len(piece)):
            scores.setdefault(piece[:end], None)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    return Pieces(scores, byte_ids, min(map(score, raw.values())) - 10, texts)


def best_segmentations(word: bytes, pieces: Pieces, n: int) -> tuple[float, list[Segmentation]]:
    """The best score of one stretch of text, and its ``n`` best segmentations (all, if there are fewer).

    Bytes can be spelled in byte pieces where no other piece fits.
    """
    size, get = len(word), pieces.scores.get
    best = [0.0] + [-math.inf] * size
    into: list[list[tuple[float, int, int]]] = [[] for _ in range(size + 1)]
    for start in range(size):
        reached = best[start]
        for end in range(start + 1, size + 1):
            found = get(word[start:end], False)
            step = found or (end == start + 1 and (pieces.unknown, pieces.byte_ids[word[start]]))
            if step:
                into[end].append((reached + step[0], start, step[1]))
                best[end] = max(best[end], reached + step[0])
            if found is False:
                break
    # Backwards from the end. As the forward scores are exact, the best way on from any position costs
    # nothing more; it is followed at once, and the next best step at each position is left for later.
    for steps in into:
        steps.sort(reverse=True)
    out: list[Segmentation] = []
    heap: list = [(0.0, 0, size, 0, None)]
    order = 0  # ties: first come, first served
    while heap and len(out) < n:
        loss, _, at, k, path = heapq.heappop(heap)
        while at:
            steps = into[at]
            score, start, piece = steps[k]
            if k + 1 < len(steps) and n > 1:
                order += 1
                heapq.heappush(heap, (loss + score - steps[k + 1][0], order, at, k + 1, path))
            at, k, path = start, 0, (piece, path)
        parts = []
        while path:
            parts.append(path[0])
            path = path[1]
        out.append((loss, _packed(parts)))
    return best[size], out


def _exchanges(words: Sequence[list[Segmentation]], n: int) -> Iterator[tuple[float, tuple[int, ...]]]:
    """The n cheapest choices of one segmentation for each word, with the sum of their losses."""
    heap: list[tuple[float, tuple[int, ...]]] = [(0.0, (0,) * len(words))]
    seen = {heap[0][1]}
    for _ in range(n):
        if not heap:
            return
        loss, choice = heapq.heappop(heap)
        yield loss, choice
        for k in range(len(words)):
            more = (*choice[:k], choice[k] + 1, *choice[k + 1 :])
            if more[k] < len(words[k]) and more not in seen:
                seen.add(more)
                heapq.heappush(heap, (sum(w[c][0] for w, c in zip(words, more)), more))


@dataclass
class _Words:
    """Best segmentations of different words: scores, losses of the second best, and ids end to end."""

    score: np.ndarray
    second: np.ndarray
    ids: np.ndarray
    edge: np.ndarray


def _steps(data: np.ndarray, after: np.ndarray, pieces: Pieces) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length in bytes: score and id of the piece that starts at each byte (minus infinity: none)."""
    digests = Digests(data)
    score, ids = np.full(len(data), pieces.unknown), np.array(pieces.byte_ids, np.int32)[data]
    out, start, length = {1: (score, ids)}, np.arange(len(data)), 1
    while len(start):
        wanted = digests.of(start, start + length)
        found, piece, known = np.full(len(start), np.nan), np.zeros(len(start), np.int32), np.zeros(len(start), bool)
        for level, (digest, scores, level_ids) in enumerate(pieces.table):
            slot = _slot(wanted, level)
            here = digest[slot] == wanted
            known |= here
            found[here], piece[here] = scores[slot[here]], level_ids[slot[here]]
        whole = ~np.isnan(found)
        if whole.any():
            if length not in out:
                out[length] = np.full(len(data), -np.inf), np.zeros(len(data), np.int32)
            out[length][0][start[whole]], out[length][1][start[whole]] = found[whole], piece[whole]
        length += 1
        start = start[known & (start + length <= after[start])]
    return out


def _segment_words(words: list[bytes], pieces: Pieces) -> _Words:
    """The forward pass over many words at once, one position of all words after the other."""
    sizes = np.array([len(w) for w in words], np.int64)
    short = np.flatnonzero(sizes < LONG_WORD)
    short = short[np.argsort(-sizes[short], kind="stable")]
    size = sizes[short]
    data = np.frombuffer(b"".join([words[i] for i in short]), np.uint8)
    begin = np.cumsum(size) - size
    steps = _steps(data, np.repeat(begin + size, size), pieces)
    # Node k of a word lies before its byte k; each word has one node more than bytes.
    node = begin + np.arange(len(short))
    best, second = np.zeros(len(data) + len(short)), np.full(len(data) + len(short), -np.inf)
    length = np.zeros(len(best), np.int64)
    for k in range(1, int(size.max(initial=0)) + 1):
        alive = int(np.searchsorted(-size, -k, "right"))  # words come longest first
        at, first = node[:alive] + k, begin[:alive] + k
        top, next_, chosen = np.full(alive, -np.inf), np.full(alive, -np.inf), np.zeros(alive, np.int64)
        for n, (score, _) in sorted(steps.items()):
            if n <= k:
                value = best[at - n] + score[first - n]
                next_ = np.maximum(next_, np.minimum(top, value))
                better = value > top
                top[better], chosen[better] = value[better], n
        best[at], second[at], length[at] = top, next_, chosen
    # Back along the best paths.
    place, k, losses = np.arange(len(short)), size.copy(), np.full(len(short), np.inf)
    taken: list[tuple[np.ndarray, np.ndarray]] = []
    while len(place):
        at = node[place] + k
        losses[place] = np.minimum(losses[place], best[at] - second[at])
        n = length[at]
        k = k - n
        ids = np.zeros(len(place), np.int32)
        for m in np.unique(n):
            ids[n == m] = steps[m][1][(begin[place] + k)[n == m]]
        taken.append((place, ids))
        place, k = place[k > 0], k[k > 0]
    score, loss = np.zeros(len(words)), np.full(len(words), np.inf)
    score[short], loss[short] = best[node + size], losses
    alone = {i: best_segmentations(words[i], pieces, 2) for i in np.flatnonzero(sizes >= LONG_WORD)}
    count = np.zeros(len(words), np.int64)
    for place, _ in taken:
        count[short[place]] += 1
    for i, (top, found) in alone.items():
        score[i], loss[i], count[i] = top, found[1][0] if len(found) > 1 else np.inf, len(found[0][1]) // 4
    edge = np.concatenate(([0], np.cumsum(count)))
    flat = np.zeros(edge[-1], np.int32)
    for step, (place, ids) in enumerate(taken):
        flat[edge[short[place] + 1] - 1 - step] = ids
    for i, (_, found) in alone.items():
        flat[edge[i] : edge[i + 1]] = np.frombuffer(found[0][1], np.int32)
    return _Words(score, loss, flat, edge)


def encode_texts(texts: Sequence[str | None], pieces: Pieces, n: int) -> Iterator[list[tuple[float, np.ndarray]]]:
    """For each whole text, scores and ids of its ``n`` best segmentations; one empty one for no text.

    As the format asks, a space is put before the text, which decoding takes away again.
    """
    raw = [b" " + t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    joined = b"".join(raw)
    data = np.frombuffer(joined, np.uint8)
    text_edge = np.concatenate(([0], np.cumsum([len(r) for r in raw])))
    # Words start where white space starts, and where texts start.
    opens = data == 32
    opens[1:] &= data[:-1] != 32
    opens[text_edge[:-1][np.diff(text_edge) > 0]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(data)) if len(start) else start
    _, first, word = np.unique(Digests(data).of(start, end), return_index=True, return_inverse=True)
    different = [joined[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
    words = _segment_words(different, pieces)
    count = np.diff(words.edge)[word]
    edge = np.concatenate(([0], np.cumsum(count)))
    ids = words.ids[np.arange(edge[-1]) + np.repeat(words.edge[word] - edge[:-1], count)]
    of_text = np.searchsorted(start, text_edge)
    for a, b in zip(of_text[:-1], of_text[1:]):
        score, best = float(words.score[word[a:b]].sum()), ids[edge[a] : edge[b]]
        out = [(score, best)]
        if n > 1 and b > a:
            # Only the n - 1 words whose second best segmentation costs least can differ.
            loss = words.second[word[a:b]]
            places = a + np.sort(np.argpartition(loss, min(n - 1, b - a) - 1)[: n - 1])
            options = [best_segmentations(different[word[i]], pieces, n)[1] for i in places]
            for total, choice in _exchanges(options, n):
                if any(choice):
                    parts, at = [], edge[a]
                    for i, option, c in zip(places, options, choice):
                        parts += [ids[at : edge[i]], np.frombuffer(option[c][1], np.int32)]
                        at = edge[i + 1]
                    out.append((score - total, np.concatenate([*parts, ids[at : edge[b]]])))
        yield out


def decode_ids(ids: Sequence[int], pieces: Pieces) -> str:
    """The text that a sequence of ids stands for; ids out of range and control pieces stand for nothing."""
    ids = np.asarray(ids, np.int64)
    texts = pieces.texts
    data = b"".join([texts[i] for i in ids[(ids >= 0) & (ids < len(texts))].tolist()])
    return data.decode("utf-8", "replace").removeprefix(" ")


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", n: int = 1, check: bool = False) -> DataFrame:
    """Add ``segmentations``: the ``n`` best of each whole text, ``array<struct<score, ids>>``, best first.

    Null and empty texts have one segmentation without ids. A column of that name is replaced. The
    vocabulary, whose size the model's file fixes, is sent to the executors once. With ``check``, the
    column ``restored`` says whether the best one decodes to the same text.
    """
    docs = docs.drop("segmentations", *["restored"] * check)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(text).to_pylist()
            for part in text_slices(values, SLICE):  # small batches also going out
                scores, sizes, found, each, same = [], [0], [np.zeros(0, np.int32)], [0], []
                for value, best in zip(values[part], encode_texts(values[part], shared.value, n)):
                    for score, ids in best:
                        scores.append(score)
                        found.append(ids)
                        sizes.append(sizes[-1] + len(ids))
                    each.append(len(scores))
                    if check:
                        same.append(decode_ids(best[0][1], shared.value) == (value or ""))
                lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(found)))
                both = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), lists], ["score", "ids"])
                rows = batch.slice(part.start, part.stop - part.start)
                rows = rows.append_column("segmentations", pa.ListArray.from_arrays(pa.array(each, pa.int32()), both))
                yield rows.append_column("restored", pa.array(same)) if check else rows

    added = T.ArrayType(T.StructType().add("score", "double").add("ids", T.ArrayType(T.IntegerType())))
    fields = [T.StructField("segmentations", added), *[T.StructField("restored", T.BooleanType())] * check]
    return docs.mapInArrow(segment, T.StructType(docs.schema.fields + fields))


def decode(ids: Column, pieces: Pieces, like: DataFrame) -> Column:
    """Texts of id sequences in a column of ``like``; null for null."""
    shared = like.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def join(sequences: pa.Array) -> pa.Array:
        return pa.array([None if s.values is None else decode_ids(s.values.to_numpy(), shared.value) for s in sequences], pa.string())

    return join(ids)
