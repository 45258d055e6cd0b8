"""Quality rules, token counts, URL filters, spot signatures and chat formatting."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.rows import SCHEMA, documents
from vitalrecs.llm import chat, quality_rules, spot_signatures, token_counts, url_filters


def test_quality_measures(spark):
    rows = documents()
    got = quality_rules.quality_measures(spark.createDataFrame(rows, SCHEMA).select("doc_id", "text"), ["doc_id"])
    found = {r["doc_id"]: r for r in got.collect()}
    for row in rows:
        text = row[1] or ""
        words, r = text.split(), found[row[0]]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words))
        assert not (r["base_failed"] and r["kept"])


ENCODING = token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
LETTERS = st.sampled_from(list("abcd thes'rlvdm    \n.,!0129é"))


@settings(max_examples=300, deadline=None)
@given(st.text(LETTERS, max_size=200), st.lists(st.tuples(st.integers(0, 200), st.integers(0, 9),
       st.text(LETTERS, max_size=6)), max_size=5), st.integers(1, 12))
def test_edited_counts_equal_fresh_counts(text, places, leaf):
    edits, at = [], 0
    for start, length, new in sorted(places):
        start = min(start, len(text))
        if start >= at:
            at = min(start + length, len(text)) + 1
            edits.append((start, at - 1, new))
    tree = token_counts.TokenTree(text, ENCODING, leaf)
    assert tree.total == len(ENCODING.encode_ordinary(text))
    tree.apply(edits)
    for start, end, new in reversed(edits):
        text = text[:start] + new + text[end:]
    assert tree.total == len(ENCODING.encode_ordinary(text))


def test_url_rules(spark):
    urls = {  # made-up addresses
        "https://www.Example.com/en/1?q": ("allow", "www.example.com/en/"),
        "http://m.example.com/en/": ("block", "example.com/en/"),
        "http://example.com": ("allow", None), "http://a.net/fr/x": ("block", "net/fr/"),
        "http://anet/fr/x": ("allow", None), "no address": ("allow", None), None: ("allow", None), "://": ("allow", None),
        "http://b.com/x://c.net/fr/": ("allow", "com/"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame(url_filters.RULES, "rule string, verdict string")
    got = {r["page_id"]: (r["verdict"], r["rule"]) for r in url_filters.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    none = url_filters.judge_urls(pages, rules.limit(0)).collect()
    assert len(none) == len(urls) and {(r["verdict"], r["rule"]) for r in none} == {("allow", None)}
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 37 == 0).alias("listed"))
    cascade = url_filters.build_cascade(keys)
    assert len(cascade) > 1
    assert keys.where(url_filters.is_listed(F.col("key"), cascade) != F.col("listed")).count() == 0


def _signatures(text: str | None) -> set[int]:
    """The signatures by reading one word after the other."""
    spots = [("", [])]
    for word in (text or "").lower().split():
        if word in spot_signatures.COMMON_WORDS or word[:-1] in spot_signatures.COMMON_WORDS and word[-1] in ".,;:":
            anchor, content = spots[-1]
            if content or not anchor or anchor.count(" ") == spot_signatures.ANCHOR_WORDS:
                spots.append((f" {word}", []))
            else:
                spots[-1] = (f"{anchor} {word}", [])
        else:
            spots[-1][1].append(word)
    found = {" " + " ".join(words[i : i + 3]) for _, words in spots for i in range(len(words) - 2)}
    for i, (anchor, words) in enumerate(spots):
        chain, at = words[:2], i + 1
        # Each missing word may stand behind one further anchor.
        while len(chain) < 2 and at < len(spots) and spots[at][1]:
            chain, at = (chain + spots[at][1])[:2], at + 1
        found.add(anchor + "\t" + "".join(f" {w}" for w in chain))
    return {xxh64_intdigest(chain, 42) >> 32 for chain in found} if (text or "").split() else set()


def test_spot_signatures(spark):
    texts = [r[1] for r in documents() if len(r[1] or "") < 20_000]
    texts += ["of the old and the new harbour of", "the", "one two", "the the", "a, b of,the c", "lantern in of the",
              "the " * 30_000, "x " + "the " * 17 + "y z", "lantern " * 30_000, "раз the два, три"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(spot_signatures.spot_signatures(F.col("t")))
    for text, (got,) in zip(texts, rows.collect(), strict=True):
        assert got == sorted(_signatures(text)), (text or "")[:200]


def test_likeness(spark):
    a, b = [1, 2, 3, 4], [2, 4]
    pair = spark.createDataFrame([(a, b), (a, a), ([], []), (a, [])], "a array<long>, b array<long>")
    shares = [r[0] for r in pair.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect()]
    assert shares == [len(b) / len(a), 1.0, 1.0, 0.0]


def test_texts_without_common_words_differ_by_all_their_words(spark):
    # Made-up texts: the same three words, then nothing in common; the last pair has one common word in front.
    first, second = (" ".join(f"{letter}{i}" for i in range(100)) for letter in "жщ")
    pairs = [(f"{start} {first}", f"{start} {second}") for start in ("раз два три", "x the раз два")]
    pairs.append((first, f"{first} конец"))
    signatures = [spot_signatures.spot_signatures(F.col(c)) for c in "ab"]
    rows = spark.createDataFrame(pairs, "a string, b string").select(spot_signatures.likeness(*signatures)).collect()
    assert [r[0] < 0.05 for r in rows] == [True, True, False] and rows[2][0] > 0.95


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|end|>", ""]), st.text(st.sampled_from("<\\|>endtur \n")))))
def test_chat_round_trip(turns):
    template = chat.ChatTemplate()
    parts, _ = chat.segments(turns, template)
    assert chat.parse("".join(p for p, _ in parts), template) == turns
    assert [chat.unescape(p) for p, trained in parts if trained] == [t for r, t in turns if r == "assistant"]


def test_conversations(spark):
    # Made-up turns: a valid conversation, one that begins with the assistant, and rows with nulls.
    rows = [(1, 1, "assistant", "hi"), (1, 0, "user", "<|end|>"), (2, 0, "assistant", "x"), (None, None, None, None)]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in got.collect()}
    assert {k: r["valid"] for k, r in found.items()} == {1: True, 2: False, None: False}
    (start, end), = found[1]["loss_spans"]
    assert found[1]["formatted"][start:end] == "hi"


def test_counts_tokens_of_very_long_white_space():
    encoding = token_counts.load_encoding(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    for text in ("word" + " \n" * 60_000 + "next one", " " * 150_000, "a" + " " * 120_000 + "b" + "\n" * 130_000):
        assert token_counts.token_count(text, encoding) == len(encoding.encode_ordinary(text))
    assert token_counts.TokenTree("so " + " " * 2_000_000 + "it is", encoding).total > 3


def test_stored_counts_follow_later_edits(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    texts = {r[0]: r[1] or "" for r in documents()}
    kinds = "doc_id long, text string, edits array<struct<start: int, end: int, new: string>>, leaves array<struct<size: long, tokens: long>>"
    rows = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], kinds)
    stored = token_counts.update_counts(rows, path, ["doc_id"]).collect()
    assert sum(r["encoded_chars"] for r in stored) == sum(map(len, texts.values()))
    for new in ("'s 7", "", "x " * 3000):
        edits = {i: [(len(t) // 2, len(t) // 2 + len(t) % 5, new), (0, 0, "so")] if len(t) > 20 else [] for i, t in texts.items()}
        rows = spark.createDataFrame([(r["doc_id"], r["text"], edits[r["doc_id"]], r["leaves"]) for r in stored], kinds)
        stored = token_counts.update_counts(rows, path, ["doc_id"]).collect()
        for i, places in edits.items():
            for start, end, words in places:
                texts[i] = texts[i][:start] + words + texts[i][end:]
        assert {r["doc_id"]: r["text"] for r in stored} == texts
        assert all(r["n_tokens"] == len(ENCODING.encode_ordinary(r["text"])) for r in stored)
        longest = max(stored, key=lambda r: len(r["leaves"]))
        assert len(longest["leaves"]) > 9 and longest["encoded_chars"] < len(longest["text"]) / 3
