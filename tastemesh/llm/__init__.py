"""Training data preparation for text corpora: filtering, scanning, deduplication, mixing, packing and search.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as empty. Texts are processed whole, so each must fit in a task's memory.
- Every input row produces an output row, including duplicates and rows with a null id.
  Rows with the same id but different texts are distinct documents.
- Extra columns are passed through or ignored. A column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.

No other part of the library imports this package.
"""
