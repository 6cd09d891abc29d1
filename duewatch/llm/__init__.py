"""Training data preparation for language models: extraction, filtering, deduplication and mixing.

Operators take documents with an integer `doc_id` and a `text`, and follow these conventions:

- Null text is treated as an empty string.
- A document is identified by its id and text together. Rows that match on both get the same
  result, and a null or duplicate id never causes one text's result to be assigned to another.
- Other columns pass through, unless a result column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""
