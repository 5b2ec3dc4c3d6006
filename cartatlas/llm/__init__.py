"""Text corpus preparation for language model training: deduplication, filtering, scanning and sequence packing.

Document operators read the `doc_id` and `text` columns. Unless documented otherwise, they ignore all other columns,
skip rows with a null `doc_id`, treat null text as empty, and return an empty result for empty input.
"""
