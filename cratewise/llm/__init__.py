"""LLM training data preparation: extraction, filtering, deduplication, mixing, packing and token files.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read only the columns they
need, so extra columns cannot cause name collisions. Null text is treated as empty. IDs are passed through and may be
null or duplicated. Documents are never split for processing, so task memory scales with the longest document.
"""

from cratewise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
