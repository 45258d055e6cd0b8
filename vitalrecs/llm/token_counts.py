"""Token counts that follow edits without encoding whole documents again.

A document's text is cut into leaves between pre-tokens, and a segment tree
over the leaves holds the token counts. An edit encodes again only the leaves
it touches, with a neighbour where it comes near a border, and updates the
sums above them. Counts equal those of encoding the edited text afresh.
``update_counts`` keeps the leaves' sizes and counts beside the text, so that
edits made weeks later cost no more than edits made at once.

Leaves are cut only where a letter is followed by a space and another letter:
there the tokenizer always starts a new pre-token, whatever stands further
away.

A null or empty text has no tokens. Documents of any length are handled; the
edits of one document must not overlap.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.sources.tables import read_table

LEAF_CHARACTERS = 1024
BORDER = re.compile(r"[a-z](?= [a-z])")
# How the vocabulary's texts are split before byte pairs are merged.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space so long that splitting it overflows the tokenizer's stack.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
# Contact details and secrets, and what stands for them once masked.
MASKS = {
    re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+"): "[email]",
    re.compile(r"\d[\d ()-]{7,30}\d(?!\w)"): "[number]",
    re.compile(r"(?<!\w)[0-9a-f]{32,}+(?!\w)"): "[secret]",
}
Edit = tuple[int, int, str]


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("counts", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def token_count(text: str, encoding: tiktoken.Encoding) -> int:
    """The number of tokens of a text, however long its white space.

    White space is one piece up to its last character, which goes with the
    word after it. Long runs are cut there and encoded without the split.
    """
    count = at = 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        count += len(encoding.encode_ordinary(text[at : blank.start()]))
        count += len(encoding._encode_single_piece(text[blank.start() : end]))
        at = end
    return count + len(encoding.encode_ordinary(text[at:]))


class TokenTree:
    """Token counts of one text; ``total`` is the count of the whole.

    ``known`` holds the characters and tokens of each leaf, as ``stored_leaves``
    gave them for this text; then nothing is encoded.
    """

    def __init__(
        self, text: str, encoding: tiktoken.Encoding, leaf_characters: int = LEAF_CHARACTERS,
        known: list[tuple[int, int]] | None = None,
    ):
        self.encoding, self.encoded = encoding, 0
        self.starts = [0]
        if known:
            self.starts = [0, *accumulate(size for size, _ in known[:-1])]
        else:
            while found := BORDER.search(text, self.starts[-1] + leaf_characters):
                self.starts.append(found.end())
        self.leaves = [text[a:b] for a, b in zip(self.starts, [*self.starts[1:], len(text)], strict=True)]
        self.width = len(self.leaves)
        if not known:
            self.encoded = len(text)
        counts = [count for _, count in known] if known else [token_count(leaf, encoding) for leaf in self.leaves]
        self.sums = [0] * self.width + counts
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self.sums[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def stored_leaves(self) -> list[tuple[int, int]]:
        """Characters and tokens of each leaf that is not empty."""
        return [(len(leaf), n) for leaf, n in zip(self.leaves, self.sums[self.width :], strict=True) if leaf]

    def _set(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        self.encoded += len(text)
        node = leaf + self.width
        change = token_count(text, self.encoding) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def apply(self, edits: list[Edit]) -> None:
        """Replace ``[start, end)`` of the original text by a string, for each edit."""
        for start, end, new in sorted(edits, reverse=True):  # from the right, so places to the left stay valid
            first = bisect_right(self.starts, max(start - 2, 0)) - 1
            last = bisect_right(self.starts, end + 1) - 1
            before = "".join(self.leaves[first : last + 1])
            at = start - self.starts[first]
            for leaf in range(first + 1, last + 1):
                self._set(leaf, "")
            self._set(first, before[:at] + new + before[at + end - start :])


def masking_edits(text: str) -> list[Edit]:
    """Edits that mask contact details and secrets; where two would overlap, the first one counts."""
    found = sorted(
        (m.start(), m.end(), mask) for pattern, mask in MASKS.items()
        if mask != "[email]" or "@" in text for m in pattern.finditer(text)
    )
    edits: list[Edit] = []
    for edit in found:
        if not edits or edit[0] >= edits[-1][1]:
            edits.append(edit)
    return edits


def count_tokens(docs: DataFrame, ranks_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """Each document's token count before and after masking, and how much was encoded again.

    ``ranks_path`` names a rank file that every executor can read.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    names = ["n_tokens", "n_edits", "encoded_chars", "n_tokens_masked"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            counts = []
            for value in batch.column("_text"):
                words = value.as_py()
                tree, edits = TokenTree(words, encoding), masking_edits(words)
                before, first = tree.total, tree.encoded
                tree.apply(edits)
                counts.append((before, len(edits), tree.encoded - first, tree.total))
            columns = list(zip(*counts, strict=True)) or [[]] * len(names)
            own = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays(
                [*own.columns, *(pa.array(c, pa.int64()) for c in columns)], names=[*own.schema.names, *names]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(run, ", ".join([*fields, *(f"{name} long" for name in names)]))


def update_counts(docs: DataFrame, ranks_path: str, keep: list[str]) -> DataFrame:
    """Apply edits to documents and bring their token counts up to date.

    ``docs`` has ``text``, ``edits`` (an array of ``start``, ``end`` and ``new``,
    places in characters; null for none) and ``leaves`` as an earlier call
    returned them for this text (null for a new document, which is encoded
    whole). Returns the ``keep`` columns, the edited ``text``, its ``n_tokens``,
    its ``leaves`` to be stored for the next call, and ``encoded_chars``. The
    names of these results cannot be among the ``keep`` columns.
    """
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"), F.col("edits").alias("_edits"), F.col("leaves").alias("_leaves"))
    leaf = pa.list_(pa.struct([("size", pa.int64()), ("tokens", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            texts, totals, leaves, encoded = [], [], [], []
            for text, edits, known in zip(*(batch.column(c) for c in ("_text", "_edits", "_leaves")), strict=True):
                stored = [(each["size"], each["tokens"]) for each in known.as_py() or []]
                tree = TokenTree(text.as_py(), encoding, known=stored)
                tree.apply([(e["start"], e["end"], e["new"]) for e in edits.as_py() or []])
                texts.append(tree.text)
                totals.append(tree.total)
                leaves.append([{"size": size, "tokens": tokens} for size, tokens in tree.stored_leaves()])
                encoded.append(tree.encoded)
            own = batch.drop_columns(["_text", "_edits", "_leaves"])
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(leaves, leaf), pa.array(encoded, pa.int64())],
                names=[*own.schema.names, "text", "n_tokens", "leaves", "encoded_chars"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-3]]
    return rows.mapInArrow(run, ", ".join([
        *fields, "text string", "n_tokens long", "leaves array<struct<size: long, tokens: long>>", "encoded_chars long",
    ]))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every stored document, before and after masking contact details."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, data_dir, "documents"), ranks, ["doc_id"])
