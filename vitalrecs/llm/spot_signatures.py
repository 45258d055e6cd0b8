"""Document fingerprints from spots: common words and the content words after them.

Common words such as "the" or "de" stand all over natural text and hardly at
all in menus or banners. A run of up to ``ANCHOR_WORDS`` of them is an anchor;
its signature is the anchor with the chain of the ``CHAIN_WORDS`` content words
that follow it, a further anchor between them skipped. The beginning of a text
is an anchor too, so any text with a word has a signature. Content words further
from an anchor than a chain reaches would leave no trace, as in other languages
or in code. So every three content words in a row are a signature as well. A
document's fingerprint is the set of its signatures.

Two fingerprints are alike by the Jaccard similarity of their sets. Sets are
sorted into partitions by length, wide enough that sets more than one
partition apart cannot reach ``LEAST_LIKENESS``; such pairs are not compared
and have likeness 0.

Without words (null or empty text) the set is empty, and two empty sets are
fully alike. Only DataFrame expressions are used.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CHAIN_WORDS = 2
ANCHOR_WORDS = 8
LEAST_LIKENESS = 0.1
# Frequent function words of English, French, German and Spanish, and the bar between table cells.
COMMON_WORDS = (
    "the of and to a in is that it on for was with as be this by are at from "
    "de la le et les des en un du une est que pour dans qui au sur par pas avec "
    "der die und den von zu das mit sich für auf ist im nicht dem eine ein als "
    "el y los se del las por con no una para su al lo como |"
).split()

# Words stand behind one space each; anchors are marked as "\n words\t".
COMMON = f" (?:{'|'.join(map(re.escape, COMMON_WORDS))})[.,;:]?(?![^ ])"
ANCHOR = f"((?:{COMMON}){{1,{ANCHOR_WORDS}}})"
SKIPPED = "\n[^\t]*\t"
CHAIN = f"\n(?=([^\t]*\t(?:(?:{SKIPPED})? [^ \n]+){{0,{CHAIN_WORDS}}}))"
CONTENT = f"(?= )(?=((?: [^ \\n]+){{{1 + CHAIN_WORDS}}}))"


def spot_signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text, as 32-bit numbers."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[ \n\t\r]+", " "))
    marked = F.concat(F.lit("\n\t"), F.regexp_replace(F.concat(F.lit(" "), words), ANCHOR, "\n$1\t"))
    # A transform of a one-element array names its element, which is then computed once.
    chains = F.transform(F.array(marked), lambda spots: F.concat(
        F.transform(F.regexp_extract_all(spots, F.lit(CHAIN), F.lit(1)),
                    lambda chain: F.when(F.contains(chain, F.lit("\n")), F.regexp_replace(chain, SKIPPED, "")).otherwise(chain)),
        F.regexp_extract_all(F.regexp_replace(spots, SKIPPED, "\n"), F.lit(CONTENT), F.lit(1)),
    ))[0]
    told = F.when(F.length(words) > 0, chains).otherwise(F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.transform(told, lambda c: F.shiftrightunsigned(F.xxhash64(c), 32))))


def fingerprint(signatures: Column) -> Column:
    """The signature set as text, eight hex digits for each signature."""
    return F.lower(F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 8, "0")), ""))


def length_partition(signatures: Column) -> Column:
    """The partition of a set's length; alike sets are at most one partition apart."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1)).cast("double")) / -math.log(LEAST_LIKENESS))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, pruned by their lengths."""
    common = F.size(F.array_intersect(a, b))
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
        .when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
        .when(F.abs(length_partition(a) - length_partition(b)) > 1, 0.0)
        .otherwise(common / (F.size(a) + F.size(b) - common))
    )
