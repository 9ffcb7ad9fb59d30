"""Token ids of whole texts, fast enough for a corpus.

A byte-level tokenizer never joins a word to the space before the next one, so a text can be cut
before every single space that a non-space follows. Words repeat, so each distinct one is encoded
once per batch and looked up from then on.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ODD_SPACE = re.compile(r" (?=\s|$)")


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a byte-level BPE tokenizer's JSON file, by default that in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes batches of texts as the tokenizer's own library would, without adding special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        of = _byte_of_character()
        ranks = {bytes(of[c] for c in word): i for word, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if word not in self.special}
        self.ranks = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, bool)
        self.opens[[i for word, i in ranks.items() if word[:1] == b" "]] = True

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        index: dict[str, int] = {}
        words, heads = [], []
        for text in texts:
            # A special token's own characters, and white space that may join with the next word's.
            whole = any(s in text for s in self.special) or _ODD_SPACE.search(text) is not None
            parts = [] if whole else text.split(" ")
            heads.append(text if whole else parts[0])
            words.append([index.setdefault(p, len(index)) for p in parts[1:]])
        table, starts = self._encode_words(list(index))
        for head, own in zip(heads, words, strict=True):
            if any(s in head for s in self.special):
                first = np.array(self.tokenizer.encode(head, add_special_tokens=False).ids, np.uint32)
            else:
                first = np.array(self.ranks.encode_ordinary(head), np.uint32)
            at = np.array(own, np.int64)
            size = starts[at + 1] - starts[at]
            ends = np.cumsum(size)
            inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
            yield np.concatenate([first, table[np.repeat(starts[at], size) + inside]])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, each with a space before it, and where each begins."""
        ids = np.array(self.ranks.encode_ordinary("".join(f" {w}" for w in words)), np.uint32)
        return ids, np.r_[np.flatnonzero(self.opens[ids]), len(ids)]
