"""Corpus preparation: deduplication, filtering, fingerprints, packing and training order of documents.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (others pass by
unread) and returns a DataFrame; ``dockflow.llm.queries`` applies them to a folder of tables.
"""
