"""Fast encoding with a lower-casing word-level BPE tokenizer file.

Such a tokenizer drops white space, and every word's ids depend on that word
alone. Words met before are therefore looked up, and only new ones are
encoded, all new words of a batch in one call. The ids equal those of the
``tokenizers`` library for the same file: the string of a special token in a
text gives that token.

The file's merges run on characters and an end-of-word mark. They are given to
``tiktoken`` as byte ranks with a zero byte as that mark; the few words that
hold the bytes used as marks go to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 600_000
WORD_END = "</w>"
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}\x01]+")
OTHER_SPACE = regex.compile(r"\s+")
# Bytes used as marks, and characters whose class depends on the Unicode version.
RECENT = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u1c89\u208f\u209d\u209e\u209f\ua7cb\ua7cc\ua7ce\ua7cf"
    "\ua7d2\ua7d4\ua7da\ua7dc\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
)
UNUSUAL = regex.compile(f"[{RECENT}\0\x01\U00010000-\U0001efff\U00020000-\U0010ffff]")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts to packed little-endian 32-bit ids."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        special = {token["content"]: np.array([token["id"]], dtype="<u4").tobytes() for token in spec["added_tokens"]}
        self.special = special
        self.special_string = regex.compile(f"({'|'.join(map(regex.escape, special)) or '(?!)'})")
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix(WORD_END)
                ranks[bytes(symbols[c] for c in word) + b"\0" * (token != word)] = rank
        self.encoding = tiktoken.Encoding(
            "words", pat_str=r"\x01|[^\x00\x01]+\x00", mergeable_ranks=ranks, special_tokens={}
        )
        self.border = ranks[b"\x01"]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        joined = "\x01".join(words)
        if joined.count("\x01") != len(words) - 1 or UNUSUAL.search(joined.replace("\x01", "")):
            for word in filter(UNUSUAL.search, words):
                ids = self.exact.encode(word, add_special_tokens=False).ids
                self.known[word] = np.array(ids, dtype="<u4").tobytes()
            words = [word for word in words if word not in self.known]
            joined = "\x01".join(words)
        marked = OTHER_SPACE.sub("", PIECE.sub("\\g<0>\0", joined))
        ids = np.array(self.encoding.encode_ordinary(marked), dtype="<u4")
        ends = np.append(np.flatnonzero(ids == self.border), len(ids)) * 4
        packed, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=False):
            self.known[word] = packed[start:end]
            start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        split = [self.special_string.split(text) for text in texts]  # text and special strings in turn
        ordinary = iter(self._encode_ordinary([part for parts in split for part in parts[::2]]))
        return [b"".join(self.special[p] if i % 2 else next(ordinary) for i, p in enumerate(parts)) for parts in split]

    def _encode_ordinary(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        split, found, gaps, new = [], [], [], set()
        for text in texts:
            if not unicodedata.is_normalized("NFC", text):
                text = unicodedata.normalize("NFC", text)
            # A final sigma lowers like any other.
            words = text.replace("\u03a3", "\u03c3").lower().split(" ")
            ids = list(map(self.known.get, words))
            missing = [i for i, known in enumerate(ids) if known is None]
            new.update([words[i] for i in missing])
            split.append(words)
            found.append(ids)
            gaps.append(missing)
        if new:
            self._learn(list(new))
        for words, ids, missing in zip(split, found, gaps, strict=True):
            for i in missing:
                ids[i] = self.known[words[i]]
        return [b"".join(ids) for ids in found]
