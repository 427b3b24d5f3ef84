"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with `doc_id` and `text`; some operators also read `lang` or `source`. Any column
may contain nulls or duplicates. The rest of the library does not depend on this subpackage.
"""
