"""Text corpus preprocessing for language model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Null
text is treated as empty. Other columns never affect the result: an operator either drops them or
passes them through, overwriting any that share a name with one of its output columns.
"""
