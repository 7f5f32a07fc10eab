"""Text corpus preparation for language-model training: filtering, deduplication and token output.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Other columns are never read,
regardless of their names, and the filters pass them through unchanged. The rest of the library
does not depend on this package.
"""
