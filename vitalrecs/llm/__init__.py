"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions and, where
it reports on a stored table, a function of ``(spark, data_dir)``:

* ``url_filters`` -- allow and block rules for page URLs (Bloom filter cascade)
* ``simhash`` -- near-duplicate documents by 64-bit fingerprints
* ``mixing`` -- mixing sources to target weights in fixed-length blocks
* ``packing`` -- packing tokenized documents into training sequences
* ``spot_signatures`` -- document fingerprints from words after common words
* ``repeats`` -- removing byte passages that repeat across documents
* ``sharding`` -- balanced contiguous shards that keep equal texts together
* ``quality_rules`` -- length and repetition rules for single documents
* ``token_counts`` -- token counts kept up to date under edits
* ``chat`` -- chat formatting with a loss mask
* ``decontamination`` -- benchmark passages inside documents (winnowing)
* ``source_divergence`` -- how far the wording of sources differs
* ``ranked_search`` -- the documents that match a set of queries best

Nothing else in the library imports this package.
"""
