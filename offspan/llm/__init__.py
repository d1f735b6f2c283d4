"""Operators that prepare a text corpus for language model training.

All operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Texts are always read in full.
* Each input row produces one output row, even if its id is null or duplicated. Identical rows get identical results.
* Empty input produces empty output.
* Other columns are ignored, regardless of name. Functions named ``with_*`` preserve them instead, overwriting
  any that share a name with an output column.
"""
