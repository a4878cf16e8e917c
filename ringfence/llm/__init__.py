"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`, and share
a common contract. Each returns one row per input row, with its output columns appended to the
input columns; an input column with the same name as an output column is replaced. Null text is
treated as empty, and text is never truncated. Duplicate rows produce identical results. Empty input
produces an empty DataFrame with the usual output schema.
"""
