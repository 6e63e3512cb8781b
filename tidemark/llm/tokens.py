"""Byte-level BPE vocabularies and the exact token ids of whole texts."""

from __future__ import annotations

import json
import os
from functools import lru_cache

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def default_tokenizer() -> str:
    """The 50k byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_tokenizer() -> str:
    """The 49k BPE vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies: visible Latin-1 bytes
    stand for themselves, the others take the code points from 256 in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ordinary tokens by their bytes, and special tokens by their text."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return ranks, special


class Encoder:
    """Token ids of whole texts.

    Texts that spell a special token go through the tokenizer library, which gives them that
    token's id; all others through a faster engine with the same vocabulary and split rule.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        ranks, special = vocabulary(path)
        self.special = tuple(special)
        self.engine = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()

    def spells_special(self, text: str) -> bool:
        """Whether the text holds the string of a special token."""
        return any(s in text for s in self.special)

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text, as the tokenizer library gives them."""
        if self.spells_special(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.engine.encode_ordinary(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(path)
