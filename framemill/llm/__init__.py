"""Operators that prepare a text corpus for training a language model.

All operators follow these conventions unless documented otherwise:

- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- Documents are identified by the composite key (ID, text). Rows with the same key get the same
  result; rows with different text are distinct documents, even if their IDs match or are null.
  Null IDs sort last.
- Operators that add columns overwrite columns of the same name and pass all others through.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written to `spark.checkpoint.dir`, so they survive executor loss.
"""
