"""Prepare text corpora for language-model training: filter, deduplicate, mix and shard.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Output offsets
are zero-based code point indices into the original text, and spans are end-exclusive.
"""
