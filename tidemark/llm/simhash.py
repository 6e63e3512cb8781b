"""Near-duplicate documents by SimHash fingerprints, looked up with Golay-code keys.

A 64-bit fingerprint is cut in three segments. Two fingerprints that differ in at most two
bits agree fully in one segment. The segment after it is at most two bits apart, and two
such words always have a word within one bit of both, so decoding every word within one bit
of a segment to its nearest codeword of the perfect (23, 12) Golay code gives the two at
least one codeword in common. A key is a full segment with one such codeword index.

Fingerprints that share a key are candidates. Their links are then verified without comparing
all pairs: two fingerprints are within two bits exactly when some value is within one bit of
both, so each value links all candidates around it to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import KEY, identified, keyed, stored, texts
from tidemark.llm.components import components

#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) Golay code.
GENERATOR = 0b110001110101


def remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - 11))
    return words


def correction_table() -> np.ndarray:
    """The at most three flipped bits that each remainder stands for."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], dtype="int64")
    table = np.zeros(1 << 11, dtype="int64")
    table[remainder(errors)] = errors
    return table


def codewords(segment: np.ndarray, width: int) -> np.ndarray:
    """For each segment value, the codeword indices of all values within one bit of it."""
    flips = np.array([0, *(1 << b for b in range(width))], dtype="int64")
    near = segment[:, None] ^ flips[None, :]
    return (near ^ correction_table()[remainder(near)]) >> 11


def lookup_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys; each fingerprint has one key at least for each segment."""
    bits = prints.view("uint64")
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype("int64") for at, width in SEGMENTS]
    rows, keys = [], []
    for i, part in enumerate(parts):
        follower = (i + 1) % len(parts)
        codes = np.sort(codewords(parts[follower], SEGMENTS[follower][1]), axis=1)
        fresh = np.ones(codes.shape, dtype=bool)
        fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, column = np.nonzero(fresh)
        rows.append(row)
        keys.append((i << 34) | (part[row] << 12) | codes[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles as a signed number; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # bytes: only A-Z change case, only ASCII white space splits
    if not words:
        return 0
    width = min(shingle, len(words))
    join = b" ".join
    hashes = np.array([xxh64_intdigest(join(s), 42) for s in zip(*(words[i:] for i in range(width)))], dtype="<u8")
    ones = np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(t, shingle) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": pd.Series(prints, dtype="int64")})

    return identified(texts(documents).mapInPandas(compute, "doc_id long, fingerprint long"))


def links(prints: DataFrame) -> DataFrame:
    """``(a, b)`` numbers of distinct fingerprints within two bits, enough to connect them all.

    ``prints`` has one row ``(fingerprint, first)`` for each distinct fingerprint.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, found = lookup_keys(batch["fingerprint"].to_numpy())
            yield pd.DataFrame({"key": found, **{c: batch[c].to_numpy()[rows] for c in ("fingerprint", "first")}})

    keyed = prints.mapInPandas(keys, "key long, fingerprint long, first long")
    groups = keyed.groupBy("key").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    candidates = keyed.join(groups.select("key"), "key", "left_semi").select("fingerprint", "first").distinct()
    flip = F.when(F.col("bit") < 64, F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0).cast("long"))
    around = candidates.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(64)))).select(
        F.col("fingerprint").bitwiseXOR(flip).alias("middle"), "first"
    )
    around = stored(around, "simhash")
    centres = around.groupBy("middle").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    return around.join(centres, "middle").where("first > low").select(F.col("first").alias("a"), F.col("low").alias("b"))


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document; a group is named by its smallest doc_id.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    grouped with all they can reach. A null, empty or blank text has fingerprint 0 and is
    linked like any other; a row without doc_id links nothing and has no group; repeated rows
    are kept; an empty table gives an empty result; other columns are not read. Exact copies meet as one fingerprint before any join.
    """
    if max_bits != 2:
        raise ValueError("the segment keys are made for at most two differing bits")
    prints = stored(fingerprints(documents, shingle), "simhash")
    distinct = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash")
    groups = components(links(distinct)).withColumnRenamed("node", "first")
    named = distinct.join(groups, "first", "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", component)


def keep_one(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with all its columns.

    Rows that repeat a doc_id leave one of them. Documents without a doc_id take part too, and
    stay only where no other document of their group has one.
    """
    rows = keyed(documents)
    found = stored(near_duplicates(rows.select(F.col(KEY).alias("doc_id"), "text"), shingle, max_bits), "simhash")
    others = stored(found.where("doc_id <> component_id").select(F.col("doc_id").alias(KEY)).distinct(), "simhash")
    kept = rows.join(others, KEY, "left_anti")
    repeated = stored(found.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(KEY)), "simhash")
    if repeated.isEmpty():
        return kept.select(documents.columns)
    single = kept.join(repeated, KEY, "left_semi").dropDuplicates([KEY])
    return kept.join(repeated, KEY, "left_anti").unionByName(single).select(documents.columns)
