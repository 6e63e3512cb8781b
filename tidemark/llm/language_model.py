"""Log-probabilities of texts under a smoothed bigram model, run as a backoff automaton.

A state is the word just read. Each bigram seen in training is an arc from its first word,
weighted with its smoothed probability. Where a state has no arc for the next word, a failure
arc leads to the state without history at a cost that depends on the state alone, and that
state knows every word. One pass over a text adds up the weights.

Smoothing gives every state ``backoff`` imaginary visits, spread as the words are overall, so
all probabilities after a state sum to one. No machine holds the whole automaton: each shard of
documents asks for the counts of its own words and bigrams, and scores with that slice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import NO_ID, identified, stored, texts
from tidemark.llm.exchange import ASKED, answer, answers, ask, block_count, mixed, packed, unpacked

SHARD_TOKENS = 2_500_000
#: Tokens scored at a time, so that only a few arrays are as long as a shard.
SLICE = 250_000
WORDS, BIGRAMS = 0, 1
#: Ends every text, and is the state before its first word. No word holds a space.
END = b" "
SHARDS = "docs binary, lengths binary, tokens binary, hashes binary"
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def held_out(doc_id: int) -> bool:
    """Documents the model never learns from; it does learn from those without an id."""
    return doc_id != NO_ID and zlib.crc32(str(doc_id).encode()) % 7 == 2


def pair_hashes(tokens: np.ndarray, hashes: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Hash of each token in a stretch of a shard together with the one before it; the end precedes the first."""
    own = hashes[tokens[start:stop]]
    before = hashes[tokens[start - 1 : stop][: len(own)]] if start else np.concatenate([hashes[:1], own[:-1]])
    return mixed(before, own)


class Shard:
    """Documents gathered until they are worth a slice of the model."""

    def __init__(self, name: str):
        self.name, self.ids = name, {END: 0}
        self.docs: list[int] = []
        self.tokens: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, text: str) -> None:
        ids = self.ids
        words = text.encode().lower().split()  # bytes: only A-Z change case, only ASCII white space splits
        row = np.fromiter((ids.setdefault(w, len(ids)) for w in [*words, END]), "<u4", len(words) + 1)
        self.docs.append(doc_id)
        self.tokens.append(row)
        self.size += len(row)

    def rows(self, blocks: int) -> Iterator[tuple]:
        """The shard itself, then its questions about words and bigrams."""
        from xxhash import xxh64_intdigest

        hashes = np.array([xxh64_intdigest(w, 7) for w in self.ids], "<u8")
        order = np.argsort(hashes)  # words are renumbered by hash; the end stays first
        order = np.concatenate([[0], order[order != 0]])
        place = np.empty(len(order), "<u4")
        place[order] = np.arange(len(order), dtype="<u4")
        hashes, tokens = hashes[order], place[np.concatenate(self.tokens)]
        lengths = np.array([len(t) for t in self.tokens], "<u4")
        learned = np.repeat([not held_out(d) for d in self.docs], lengths)
        data = packed(np.array(self.docs, "<i8")), packed(lengths), packed(tokens), packed(hashes)
        yield self.name, -1, 0, None, None, *data
        counts = np.bincount(tokens[learned], minlength=len(hashes))
        sort = np.argsort(hashes)
        pairs, at = np.unique(pair_hashes(tokens, hashes), return_inverse=True)
        for kind, keys, n in (WORDS, hashes[sort], counts[sort]), (BIGRAMS, pairs, np.bincount(at[learned], minlength=len(pairs))):
            for row in ask(self.name, kind, keys, n, blocks):
                yield *row, None, None, None, None


def gather(documents: DataFrame, blocks: int) -> DataFrame:
    """Shards of tokenized documents, and their questions to the corpus."""
    schema = f"{ASKED}, {SHARDS}"
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n = TaskContext.get().partitionId(), 0
        shard = Shard(f"{part}-{n}")
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shard.add(doc_id, text)
                if shard.size >= SHARD_TOKENS:
                    yield pd.DataFrame(shard.rows(blocks), columns=names)
                    n += 1
                    shard = Shard(f"{part}-{n}")
        if shard.docs:
            yield pd.DataFrame(shard.rows(blocks), columns=names)

    return texts(documents).mapInPandas(read, schema)


def traverse(shard: pd.Series, slice_: pd.DataFrame, total: int, distinct: int, backoff: float) -> pd.DataFrame:
    """Score a shard's documents with its slice of the automaton."""
    docs, lengths, tokens, hashes = (unpacked(shard[c]) for c in ("docs", "lengths", "tokens", "hashes"))
    seen = np.empty(len(hashes))
    seen[np.argsort(hashes)] = answers(slice_, WORDS)
    keys, arcs = np.unique(pair_hashes(tokens, hashes)), answers(slice_, BIGRAMS)
    anywhere = (seen + 1) / (total + distinct + 1)
    logs = np.log10(anywhere)
    followed = np.empty(len(tokens))
    for start in range(0, len(tokens), SLICE):
        own = tokens[start : start + SLICE]
        # The end of one text is the state before the next.
        state = tokens[start - 1 : start - 1 + len(own)] if start else np.concatenate([np.zeros(1, tokens.dtype), own[:-1]])
        count = arcs[np.searchsorted(keys, pair_hashes(tokens, hashes, start, start + SLICE))].astype("float64")
        failure = backoff / (seen[state] + backoff)
        reached = np.where(count > 0, count / (seen[state] + backoff), 0) + failure * anywhere[own]
        followed[start : start + SLICE] = np.log10(reached)
    del keys, arcs
    starts = np.cumsum(lengths, dtype="int64") - lengths
    add = lambda values: np.add.reduceat(values, starts)
    return pd.DataFrame(
        {
            "doc_id": docs,
            "held_out": [held_out(d) for d in docs],
            "n_tokens": lengths.astype("int64"),
            "n_known": add((seen[tokens] > 0).astype("int64")),
            "train_tokens": total,
            "base_score": add(logs[tokens]),
            "score": add(followed),
        }
    )


def score_texts(documents: DataFrame, backoff: float = 300.0) -> DataFrame:
    """Log10 probability of every whole text, learned from the documents that are not held out.

    ``base_score`` is that of a model without history and with add-one counts. Every text ends
    with one end token, so a null, empty or blank text has just that. Repeated rows are learned
    from and scored each; an empty table gives an empty result; other columns are not read.
    """
    rows = stored(gather(documents, block_count(documents)), "language-model")
    shards = rows.where("kind < 0").select("shard", *[c.split()[0] for c in SHARDS.split(", ")])
    asked = rows.where("kind >= 0").select("shard", "kind", "block", "keys", "counts")
    replies = stored(answer(asked), "language-model")
    sizes = replies.where(F.col("kind") == WORDS).agg(F.sum("total"), F.sum("distinct")).first()
    total, distinct = (int(n or 0) for n in sizes)

    def score(shard: pd.DataFrame, slice_: pd.DataFrame) -> pd.DataFrame:
        return traverse(shard.iloc[0], slice_, total, distinct, backoff)

    return identified(shards.groupBy("shard").cogroup(replies.groupBy("shard")).applyInPandas(score, SCORES))
