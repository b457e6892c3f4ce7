"""Operators for preprocessing a text corpus for language model training.

They take DataFrames with an integer ``doc_id`` column and a ``text`` column. No other part of the
library depends on them. Unless an operator documents otherwise:

- null text is treated as an empty string, and long text is never truncated;
- rows with the same id are duplicates of one document, and each gets that document's result;
- other columns are never read, and pass through unless the caller gives an output column the same name;
- empty input produces an empty result with the usual schema.
"""
