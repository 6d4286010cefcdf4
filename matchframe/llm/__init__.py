"""Text preprocessing for LLM training: deduplication, filtering, scanning, formatting, packing and storage.

Document operators accept any DataFrame with an integer `doc_id` and a string `text`. They all handle
null and duplicate ids as described in `corpus.deduplicate_by_doc_id`. Nothing else in the library
depends on this package.
"""
