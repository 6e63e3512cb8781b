"""Token counts at every prefix of a text, by dynamic programming over byte-level BPE.

The encoding of a prefix ends with exactly one token, so the count at byte ``i`` is the count
at the start of that last token plus one. A candidate last token is the right one when it and
the token before it stay as they are if encoded together. The table answers how long a text
is, and where to cut it for a token budget, without encoding any prefix anew.

Whole texts are cut before each single space between visible characters, a gap no token
crosses. Each distinct chunk is counted once per worker and remembered. Strings of special tokens
are one token each, and what lies between them is counted on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame

from tidemark.llm.common import identified, texts
from tidemark.llm.tokens import SPLIT, encoder, vocabulary

RARE_SPACE = re.compile(r"[^\S \n]")
REMEMBERED = 1_000_000
COLUMNS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, cut_chars long"


def chunks(text: str) -> list[str]:
    """Cut before each single space between visible characters; later chunks keep that space."""
    head, *rest = text.split(" ")
    tight = not ("  " in text or " \n" in text or "\n " in text or text[:1].isspace() or text[-1:].isspace())
    if tight and not RARE_SPACE.search(text):
        return [head, *[f" {r}" for r in rest]]
    out = [head]
    for part in rest:
        if part and out[-1] and not part[0].isspace() and not out[-1][-1].isspace():
            out.append(f" {part}")
        else:
            out[-1] += f" {part}"
    return out


class Counter(dict):
    """Chunk to its number of tokens."""

    def __init__(self, path: str):
        import regex

        super().__init__()
        self.encoder = encoder(path)
        self.ranks, special = vocabulary(path)
        self.special = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True))) or '(?!)'})")
        self.longest = max(map(len, self.ranks))
        self.pieces = regex.compile(SPLIT).findall
        self.space = regex.compile(r"\s").match
        self.stays: dict[tuple[bytes, bytes], bool] = {}
        self.words: dict[str, int] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """Plain byte-pair merging, lowest rank first."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether two tokens side by side are the encoding of their joined bytes."""
        pair = (before, token)
        if (known := self.stays.get(pair)) is None:
            if len(self.stays) >= REMEMBERED:
                self.stays.clear()
            known = self.stays[pair] = self.merged(before + token) == [before, token]
        return known

    def prefixes(self, piece: bytes) -> list[int]:
        """Token counts at bytes 0 to n of one piece, in which merges are free."""
        last, count = [b""], [0]
        ranks, stays = self.ranks, self.stays
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token not in ranks:
                    continue
                fits = not start or stays.get((last[start], token))
                if fits is None:
                    fits = self.follows(last[start], token)
                if fits:
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        return count

    def __missing__(self, chunk: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[chunk] = sum(map(self.count, self.pieces(chunk)))
        return found

    def count(self, piece: str) -> int:
        """Tokens of one piece; chunks that differ in punctuation share their words."""
        if (found := self.words.get(piece)) is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            data = piece.encode()
            found = self.words[piece] = 1 if data in self.ranks else self.prefixes(data)[-1]
        return found

    def sections(self, text: str) -> list[tuple[str, str]]:
        """Ordinary texts, each with the special token after it; the last has none."""
        if not self.encoder.spells_special(text):
            return [(text, "")]
        parts = [*self.special.split(text), ""]
        return list(zip(parts[::2], parts[1::2]))

    def table(self, text: str) -> list[int]:
        """Token counts of ``text[:0]``, ``text[:1]``, ... up to the whole text."""
        counts = [0]
        for plain, special in self.sections(text):
            # A special token cut short is ordinary text.
            at = self.table(plain + special[:-1]) if special else self.plain_table(plain)
            done = counts[-1]
            counts += [done + n for n in at[1:]]
            if special:
                counts.append(done + at[len(plain)] + 1)
        return counts

    def plain_table(self, text: str) -> list[int]:
        """The table of a text without special tokens."""
        counts, done = [0], 0
        pieces = self.pieces(text)
        for k, piece in enumerate(pieces):
            at = self.prefixes(piece.encode())
            ends = accumulate(len(c.encode()) for c in piece)
            if piece in ("'re", "'ve", "'ll"):  # cut short, they are an apostrophe and a letter
                counts += [done + 1, done + 2, done + at[-1]]
            elif k and self.space(piece) and self.space(pieces[k - 1][-1]):
                # A text that ends inside white space keeps that run in one piece.
                run = len(pieces[k - 1])
                joined = self.prefixes((pieces[k - 1] + piece[0]).encode())
                counts += [counts[-1 - run] + joined[-1], *(done + at[e] for e in list(ends)[1:])]
            else:
                counts += [done + at[e] for e in ends]
            done += at[-1]
        return counts

    def measure(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the whole text, and the characters of its longest chunk-wise prefix within ``limit``."""
        parts, counts = [], []
        for plain, special in self.sections(text):
            own = chunks(plain)
            counts += [self[p] for p in own]
            if special:
                own[-1] += special
                counts[-1] += 1
            parts += own
        total = sum(counts)
        if total <= limit:
            return total, len(text)
        kept = chars = 0
        for part, n in zip(parts, counts):
            if kept + n > limit:
                return total, chars + self.cut(part, limit - kept)
            kept, chars = kept + n, chars + len(part)
        return total, chars

    def cut(self, text: str, limit: int) -> int:
        """Characters of the longest prefix of at most ``limit`` tokens."""
        return max(i for i, n in enumerate(self.table(text)) if n <= limit)


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """One counter per worker process."""
    return Counter(path)


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text, whether it exceeds ``limit`` tokens, and where to cut it.

    ``cut_chars`` is the length in characters of the longest prefix within the limit, the
    whole text if it fits. A null text counts as empty and has no tokens; rows that repeat
    are counted each; an empty table gives an empty result; other columns are not read.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = counter(tokenizer)
        for batch in batches:
            found = [table.measure(t, limit) for t in batch["text"]]
            tokens = pd.Series([n for n, _ in found], dtype="int64")
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].to_numpy(),
                    "n_bytes": [len(t.encode()) for t in batch["text"]],
                    "n_tokens": tokens,
                    "over_limit": tokens > limit,
                    "cut_chars": [c for _, c in found],
                }
            )

    return identified(texts(documents).mapInPandas(count, COLUMNS))
