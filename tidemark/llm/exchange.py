"""Corpus-wide counts of hashed keys, asked for and answered in compact sorted blocks.

A shard (a few million tokens) knows its distinct keys. It sends them in blocks, each a range
of the hash space, and gets back how often each key occurs in the whole corpus, in the order
it sent them. Frequent keys are counted once per shard before they move, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks of hashed keys with the sender's own counts, and the answers to them.
ASKED = "shard string, kind int, block int, keys binary, counts binary"
ANSWERED = "shard string, kind int, block int, totals binary, distinct long, total long"
BYTES_PER_BLOCK = 16_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One well-spread 64-bit hash for each pair of hashes; order matters."""
    x = (a ^ (a >> np.uint64(29))) * MIX + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def packed(values: np.ndarray) -> bytes:
    """Compressed with equal-weight bytes side by side, as most high bytes are alike."""
    import zstandard

    planes = np.ascontiguousarray(values.view("uint8").reshape(len(values), values.itemsize).T)
    return values.dtype.str.encode() + zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The array that :func:`packed` took."""
    import zstandard

    kind = np.dtype(data[:3].decode())
    planes = np.frombuffer(zstandard.decompress(data[3:]), "uint8")
    return np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind).ravel()


def block_count(documents: DataFrame) -> int:
    """Blocks of the hash space for this much text, so that one block always fits a task."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + size // BYTES_PER_BLOCK


def ask(shard: str, kind: int, keys: np.ndarray, counts: np.ndarray, blocks: int) -> Iterator[tuple]:
    """Rows of :data:`ASKED` for sorted distinct keys."""
    bounds = np.array([(i << 64) // blocks for i in range(1, blocks)], "uint64")
    cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    for block, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            steps = np.diff(keys[a:b], prepend=np.uint64(0))
            yield shard, kind, block, packed(steps), packed(counts[a:b].astype("<u4"))


def answer(asked: DataFrame, mark_first: bool = False) -> DataFrame:
    """Corpus-wide totals for every block, aligned with the keys that were sent.

    ``distinct`` and ``total`` sum over all rows to the corpus's distinct keys with a count
    and to all its counts, for each kind. With ``mark_first`` totals are doubled, plus one
    for the single shard that is first to send a key.
    """

    def add(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("shard")
        keys = [np.cumsum(unpacked(k), dtype="uint64") for k in group["keys"]]
        counts = np.concatenate([unpacked(c) for c in group["counts"]])
        found, sender, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(place, counts, len(found)).astype("<u8")
        replies = totals[place]
        if mark_first:
            replies *= np.uint64(2)
            replies[sender] += np.uint64(1)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        out = group[["shard", "kind", "block"]].assign(totals=[packed(t) for t in np.split(replies, ends)], distinct=0, total=0)
        out.iloc[0, 4:] = [int((totals > 0).sum()), int(totals.sum())]
        return out

    return asked.groupBy("kind", "block").applyInPandas(add, ANSWERED)


def answers(rows: pd.DataFrame, kind: int) -> np.ndarray:
    """All totals of one kind in a shard's answers, in the order of its sorted keys."""
    own = rows[rows["kind"] == kind].sort_values("block")
    return np.concatenate([unpacked(t) for t in own["totals"]]) if len(own) else np.zeros(0, "<u8")
