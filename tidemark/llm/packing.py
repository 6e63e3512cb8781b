"""Best-fit packing of tokenized documents into fixed-length sequences.

Which documents share a sequence depends on lengths alone, and there are at most ``capacity``
distinct lengths. The plan is therefore made on the counts of each length, whatever the size
of the corpus: documents above a third of the capacity are matched first, at most two to a
sequence, each with the longest partner that fits; shorter ones then fill the smallest
remaining gap that holds them. The plan says which ranks within a length go to which
sequences, and every document finds its place by its rank.
"""

from __future__ import annotations

import bisect
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import identified, stored, texts
from tidemark.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"
#: Pieces of each length are ranked in groups of about this many, and in no fewer groups than ``RANK_GROUPS``,
#: so that no length is ranked by one task.
RANKED_TOGETHER = 1_000_000
RANK_GROUPS = 64


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and a closing ``end_id``, cut into pieces of at most ``capacity``.

    Only longer documents are cut; the first piece takes what the full ones leave.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = [*encode(text), end_id]
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    crc = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
                    rows.append((doc, piece, start, end - start, crc))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(documents).mapInPandas(cut, PIECES)


class Plan:
    """Runs of equal sequences: ``n`` ranks of one length go, from ``rank`` on, to ``n``
    consecutive sequences from ``sequence`` on, at ``offset``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, {n: c for n, c in counts.items() if c}
        self.used: dict[int, int] = defaultdict(int)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.open: list[int] = []
        self.sequences = 0
        self.match_large()
        self.fill_small()

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.used[length], n, sequence, offset))
        self.used[length] += n
        self.left[length] -= n

    def leave(self, gap: int, sequence: int, n: int) -> None:
        """Note ``n`` sequences with ``gap`` tokens free at their end."""
        if gap and n:
            if not self.gaps[gap]:
                bisect.insort(self.open, gap)
            self.gaps[gap].append((sequence, n))

    def match_large(self) -> None:
        large = sorted(n for n in self.left if 3 * n > self.capacity)
        while large:
            length = large[-1]
            if not self.left[length]:
                large.pop()
                continue
            fits = bisect.bisect_right(large, self.capacity - length)
            while fits and (not self.left[large[fits - 1]] or large[fits - 1] == length and self.left[length] < 2):
                fits -= 1
            partner = large[fits - 1] if fits else 0
            n = self.left[length]
            if partner:
                n = n // 2 if partner == length else min(n, self.left[partner])
            self.place(length, n, self.sequences, 0)
            if partner:
                self.place(partner, n, self.sequences, length)
            self.leave(self.capacity - length - partner, self.sequences, n)
            self.sequences += n

    def fill_small(self) -> None:
        for length in sorted((n for n in self.left if self.left[n]), reverse=True):
            while left := self.left[length]:
                at = bisect.bisect_left(self.open, length)
                if at < len(self.open):
                    gap = self.open[at]
                    first, n = self.gaps[gap].pop()
                    if not self.gaps[gap]:
                        self.open.pop(at)
                else:
                    gap, first, n = self.capacity, self.sequences, -(-left // (self.capacity // length))
                    self.sequences += n
                each = min(gap // length, left)
                full = min(n, left // each)
                for k in range(each):
                    self.place(length, full, first, self.capacity - gap + k * length)
                self.leave(gap - each * length, first, full)
                self.leave(gap, first + full, n - full)

    def lookup(self) -> dict[int, np.ndarray]:
        """Length to its runs ``(rank, sequence, offset)``, by rank."""
        runs = defaultdict(list)
        for length, rank, n, sequence, offset in self.runs:
            if n:
                runs[length].append((rank, sequence, offset))
        return {k: np.array(v, dtype="int64") for k, v in runs.items()}


def ranked(pieces: DataFrame, groups: int) -> DataFrame:
    """Number the pieces of each length from 0, as ``rank``, without gathering a length in one task."""
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups)))
    counts = grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = grouped.withColumn("rank", F.row_number().over(within) - 1)
    return numbered.join(firsts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("first"))


def pack(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every token of every document in one of as few sequences as best fit gives.

    Returns a row for each piece: its place in its document (``piece``, ``start``, ``length``),
    a checksum of its ids, and its place among the sequences (``sequence_id``, ``offset``).
    A null or empty text is one piece that holds only ``end_id``; repeated rows are placed
    each; an empty table gives an empty result; other columns are not read.
    """
    pieces = stored(token_pieces(documents, tokenizer, capacity, end_id), "packing")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    runs = Plan(counts, capacity).lookup()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), "int64"), np.zeros(len(batch), "int64")
            for length, rows in batch.groupby("length").indices.items():
                found, rank = runs[length], batch["rank"].to_numpy()[rows]
                run = found[np.searchsorted(found[:, 0], rank, side="right") - 1]
                sequence[rows], offset[rows] = run[:, 1] + rank - run[:, 0], run[:, 2]
            yield batch[["doc_id", "piece", "start", "length", "ids_crc32"]].assign(sequence_id=sequence, offset=offset)

    groups = max([RANK_GROUPS, *(n // RANKED_TOGETHER for n in counts.values())])
    return identified(ranked(pieces, groups).mapInPandas(place, PLACED))
