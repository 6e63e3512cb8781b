"""Exact removal of long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else. Every such
window has an anchor: its gram with the smallest hash, which depends on the window alone.
Neighbouring windows mostly share their anchor and form a stretch. Equal windows have equal
anchors, so windows only need comparing where different stretches share one:

1. Shards of documents ask how often their stretches and anchors occur in the corpus. A stretch
   that occurs twice is repeated as a whole; one whose anchor occurs nowhere else is unique.
2. For the rest, each distinct stretch sends its single windows once, and those found twice are
   repeated too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.llm.common import identified, stored, texts
from tidemark.llm.exchange import ASKED, answer, answers, ask, block_count, mixed, packed, unpacked

GRAM = 40
SHARD_BYTES = 16_000_000
ANCHORS, STRETCHES, WINDOWS = 0, 1, 2
#: An odd multiplier and its inverse modulo 2^64, to slide hashes along a text.
STEP = 0x5851F42D4C957F2D
BACK = pow(STEP, -1, 1 << 64)
SHARDS = "docs binary, lengths binary, text binary"
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse up to ``2**bits``, and a number for each byte value."""
    ones = np.ones((1 << bits) + 1, "uint64")
    up, down = ones * np.uint64(STEP), ones * np.uint64(BACK)
    up[0] = down[0] = 1
    values = np.random.default_rng(3).integers(1, 1 << 63, 256, "uint64")
    return np.multiply.accumulate(up), np.multiply.accumulate(down), values


class Windows:
    """Hashes of one document's windows, and its stretches of windows with a common anchor."""

    def __init__(self, data: np.ndarray, length: int):
        up, down, values = powers(max(20, len(data).bit_length()))
        self.sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(values[data] * up[: len(data)], dtype="uint64")])
        self.down, self.length = down, length
        gram = min(GRAM, length)
        grams = self.hashes(np.arange(len(data) - gram + 1), gram)
        place = np.uint64((1 << len(data).bit_length()) - 1)
        least = (mixed(grams, grams) & ~place) | np.arange(len(grams), dtype="uint64")  # ties go to the first
        wide, width = 1, length - gram + 1
        while 2 * wide <= width:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if width > wide:
            least = np.minimum(least[: wide - width], least[width - wide :])
        anchors = (least & place).astype("int64")
        self.first = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.last = np.append(self.first[1:], len(anchors)) - 1
        at = anchors[self.first]
        self.anchors = grams[at]
        shape = ((self.last - self.first) << 32 | (at - self.first)).astype("uint64")
        self.stretches = mixed(self.hashes(self.first, self.last - self.first + length), shape)

    def hashes(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Hashes of the strings of ``size`` bytes from each start."""
        found = (self.sums[starts + size] - self.sums[starts]) * self.down[starts]
        return mixed(found, found)

    def inside(self, stretch: int) -> np.ndarray:
        """Hashes of the single windows of a stretch."""
        return self.hashes(np.arange(self.first[stretch], self.last[stretch] + 1), self.length)


class Shard:
    """Some documents and all their stretches, one after another."""

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, data: np.ndarray, length: int):
        self.docs = docs
        self.texts = np.split(data, np.cumsum(lengths, dtype="int64")[:-1])
        self.windows = [Windows(t, length) if len(t) >= length else None for t in self.texts]
        some = [w for w in self.windows if w]
        none = np.zeros(0, "uint64")
        self.anchors = np.concatenate([none, *(w.anchors for w in some)])
        self.stretches = np.concatenate([none, *(w.stretches for w in some)])

    def questions(self, name: str, blocks: int) -> Iterator[tuple]:
        for kind, keys in (ANCHORS, self.anchors), (STRETCHES, self.stretches):
            yield from ask(name, kind, *np.unique(keys, return_counts=True), blocks)

    def judge(self, replies: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which stretches are repeated, which are still open, and which send their windows."""
        _, at = np.unique(self.anchors, return_inverse=True)
        _, here, own = np.unique(self.stretches, return_index=True, return_inverse=True)
        with_anchor = answers(replies, ANCHORS)[at] >> np.uint64(1)
        reply = answers(replies, STRETCHES)[own]
        alike, sent_first = reply >> np.uint64(1), (reply & np.uint64(1)).astype(bool)
        local = np.zeros(len(own), bool)
        local[here] = True
        shared = with_anchor > alike
        return alike > 1, shared & (alike == 1), shared & sent_first & local

    def each(self) -> Iterator[tuple[int, Windows | None, int]]:
        """Documents' numbers, their windows and the number of their first stretch."""
        start = 0
        for i, w in enumerate(self.windows):
            yield i, w, start
            start += len(w.first) if w else 0


def opened(row: pd.Series, length: int) -> Shard:
    return Shard(unpacked(row["docs"]), unpacked(row["lengths"]), unpacked(row["text"]), length)


def gather(documents: DataFrame, length: int, blocks: int) -> DataFrame:
    """Shards of whole texts, and their questions about anchors and stretches."""
    schema = f"{ASKED}, {SHARDS}"
    names = [c.split()[0] for c in schema.split(", ")]

    def rows(name: str, docs: list[int], data: list[bytes]) -> pd.DataFrame:
        ids, sizes = np.array(docs, "<i8"), np.array([len(d) for d in data], "<u4")
        text = np.frombuffer(b"".join(data), "uint8")
        out = [(name, -1, 0, None, None, packed(ids), packed(sizes), packed(text))]
        out += [(*q, None, None, None) for q in Shard(ids, sizes, text, length).questions(name, blocks)]
        return pd.DataFrame(out, columns=names)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n, docs, data, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                docs.append(doc_id)
                data.append(text.encode())
                size += len(data[-1])
                if size >= SHARD_BYTES:
                    yield rows(f"{part}-{n}", docs, data)
                    n, docs, data, size = n + 1, [], [], 0
        if docs:
            yield rows(f"{part}-{n}", docs, data)

    return texts(documents).mapInPandas(read, schema)


def remove_repeats(documents: DataFrame, length: int = 400, keep_text: bool = True) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that occur elsewhere too.

    Occurrences may overlap, lie in the same document, or in another; all of them go, as judged
    on the input. ``n_spans`` counts maximal removed runs, ``kept_sha256`` digests what is left,
    and ``kept`` holds it as text (cut characters become replacement characters; null without
    ``keep_text``). Null and short texts stay whole; repeated rows repeat each other's bytes; an
    empty table gives an empty result; a null doc_id stays null; other columns are not read.
    """
    blocks = block_count(documents)
    rows = stored(gather(documents, length, blocks), "repeats")
    shards = rows.where("kind < 0").select("shard", "docs", "lengths", "text")
    questions = [c.split()[0] for c in ASKED.split(", ")]
    replies = stored(answer(rows.where("kind >= 0").select(questions), mark_first=True), "repeats")

    def windows(shard: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        name, own = shard["shard"].iloc[0], opened(shard.iloc[0], length)
        if not len(own.anchors):
            return pd.DataFrame(columns=questions)
        _, _, sends = own.judge(replies)
        sent = [w.inside(k) for _, w, start in own.each() if w for k in np.flatnonzero(sends[start : start + len(w.first)])]
        keys, counts = np.unique(np.concatenate([np.zeros(0, "uint64"), *sent]), return_counts=True)
        return pd.DataFrame(ask(name, WINDOWS, keys, counts, blocks), columns=questions)

    def known(replies: pd.DataFrame, own: Shard, sends: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Corpus-wide counts of the windows this shard sent, by document and stretch."""
        places = [(i, k) for i, w, start in own.each() if w for k in np.flatnonzero(sends[start : start + len(w.first)])]
        sent = [own.windows[i].inside(k) for i, k in places]
        if not sent:
            return {}
        _, at = np.unique(np.concatenate(sent), return_inverse=True)
        counts = answers(replies, WINDOWS)[at]
        return dict(zip(places, np.split(counts, np.cumsum([len(s) for s in sent])[:-1])))

    def cut(shard: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        own = opened(shard.iloc[0], length)
        whole, still_open, sends = own.judge(replies) if len(own.anchors) else (np.zeros(0, bool),) * 3
        counts = known(replies, own, sends)
        out = []
        for i, w, start in own.each():
            data, edges = own.texts[i], np.zeros(len(own.texts[i]) + 1, "int32")
            for k in range(len(w.first)) if w else ():
                if whole[start + k]:
                    edges[w.first[k]] += 1
                    edges[w.last[k] + length] -= 1
                elif still_open[start + k]:
                    starts = w.first[k] + np.flatnonzero(counts[i, k] > 1)
                    edges[starts] += 1
                    edges[starts + length] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int((np.diff(gone.astype("int8"), prepend=0) == 1).sum())
            text = kept.decode(errors="replace") if keep_text else None
            out.append((own.docs[i], len(data), int(gone.sum()), spans, sha256(kept).hexdigest(), text))
        return pd.DataFrame(out, columns=[c.split()[0] for c in KEPT.split(", ")])

    by_shard = shards.groupBy("shard")
    single = answer(by_shard.cogroup(replies.groupBy("shard")).applyInPandas(windows, ASKED))
    return identified(by_shard.cogroup(replies.unionByName(stored(single, "repeats")).groupBy("shard")).applyInPandas(cut, KEPT))
