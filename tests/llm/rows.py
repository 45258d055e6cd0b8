"""Small tables for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard string"
WORDS = ("the of and to in that harbour lantern copper meadow thistle anchor violet marble orchard canyon "
         "ember falcon glacier hollow ivory juniper kestrel lagoon mosaic nectar opal pebble quarry").split()


def documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Prose with exact and near copies, shared passages, repeated lines, nulls, empty and long texts."""
    rng = random.Random(seed)

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))

    shared = prose(30)
    texts: list[str | None] = [prose(rng.randint(5, 300)) for _ in range(count)]
    texts += [texts[3], texts[3], texts[4] + " coda", prose(40) + shared, shared + prose(20), "é" * 80 + shared]
    texts += [None, None, "", " \n\t", "a" * 300, "a" * 400, "one", "same line here\n" * 40, prose(9000)]
    rows = [(i, t, "en", rng.choice(["web", "books", "news", None]), None, "x", None) for i, t in enumerate(texts)]
    rows.append(rows[5])  # a repeated row
    rng.shuffle(rows)
    return rows
