"""Prepare text corpora for language model training.

Ingestion: ``warc_writer``, ``warc_reader`` and ``style_tree``. Filtering: ``language_id`` and
``decontamination``. Deduplication: ``line_dedup``, ``substring_dedup``, ``jaccard_join`` and
``fingerprints``. Encoding: ``tool_calls`` and ``bpe``.

The rest of the library does not depend on this package.
"""
