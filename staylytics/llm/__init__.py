"""Corpus preparation for language model training: cleaning, scanning, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage. Its operators take a DataFrame of documents with
`doc_id` and `text` columns. Operators that return the input rows preserve all other columns, except that
an output column overwrites any input column with the same name.
"""
