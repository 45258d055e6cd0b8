"""From raw documents to packed training sequences in five stages.

Each stage takes and returns a table of documents; the last one returns the
training sequences in pieces: the token ids of every piece of every document,
its sequence and its place there. A document that the mix takes more than once
has a ``text_id`` for each time. ``run`` writes
each stage's result to the session's shared folder and hands it to the next.

1. Documents that fail the quality rules go.
2. Of each group of near-duplicates one document stays.
3. Passages that also stand in a document with a smaller id are cut out;
   documents with nothing left go.
4. Sources are mixed to their target weights: documents of a source with a
   high weight appear up to three times, others in part or not at all.
5. What remains is packed into sequences.

Columns beside ``doc_id``, ``text`` and ``source`` are carried along whatever
their names; ``n_chars`` follows the text. Null and empty texts fail the first
stage. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrecs.llm import mixing, packing, quality_rules, repeats, simhash
from vitalrecs.llm.common import stored
from vitalrecs.sources.tables import read_table

# Word shingles and bit distance of the near-duplicate stage.
SHINGLE_WORDS = 4
MAX_BITS = 4


def _boxed(docs: DataFrame) -> DataFrame:
    """The text beside one struct of all other columns, whose names then cannot clash."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"))


def _unboxed(boxed: DataFrame, columns: list[str]) -> DataFrame:
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return boxed.select(*[own.get(c, F.col(f"_others.`{c}`")).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.quality_measures(_boxed(docs).drop("doc_id"), ["text", "_others"])
    return _unboxed(judged.where("kept"), docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    numbered = stored(_boxed(docs).drop("doc_id").withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = simhash.near_duplicates(numbered, SHINGLE_WORDS, MAX_BITS, id_column="_row")
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return _unboxed(numbered.join(first, "_row", "left_semi"), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    cut = repeats.remove_repeats(_boxed(docs), ["_others"])
    # A cut may part the bytes of a character; what is left of it goes too. Replacement
    # characters that the text had before wait behind a code that no text may contain.
    apart = F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit("\ufdd0"))
    whole = F.replace(F.replace(F.make_valid_utf8(apart), F.lit("\ufffd"), F.lit("")), F.lit("\ufdd0"), F.lit("\ufffd"))
    texts = cut.withColumn("text", F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(whole))
    return _unboxed(texts.where("n_removed = 0 or length(trim(text)) > 0"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents, or parts of them, as often as the mix takes them."""
    boxed = _boxed(docs).withColumn("source", F.col("_others.source"))
    return _unboxed(mixing.mixed_documents(boxed), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece of every document, and their place in the training sequences."""
    packed = packing.packed_texts(docs, packing.default_tokenizer(), ["doc_id"])
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_distinct),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
