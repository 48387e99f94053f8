"""Text corpus preparation for language-model training: deduplication, filtering, decontamination and packing.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column; the prefix trie takes
conversation turns. Nothing else in the library imports this subpackage.
"""
