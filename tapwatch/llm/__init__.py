"""Operators that prepare a training corpus: extraction, filtering, deduplication, search, mixing and tokenising.

Nothing else in the library depends on this subpackage. Its operators read the columns ``doc_id`` and ``text``
from documents, ``url`` and ``html`` from pages, and ``vec_id`` and ``embedding`` from vectors.
"""
