"""Prepare text corpora for training language models: filter, deduplicate, score, format and tokenise them.

Operators take a table of documents with the columns `doc_id` and `text` and ignore all others. Unless documented
otherwise, null text is treated as empty, a null or duplicate `doc_id` is passed through like any other, and empty
input produces an empty result. Nothing else in `hazeline` depends on this package.
"""
