"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Unless documented otherwise, an operator reads the columns ``doc_id`` (an integer) and ``text`` and follows these rules:

* Other columns are ignored, regardless of their names.
* Rows with a null ID are dropped, and null text is treated as an empty string.
* Texts are never truncated. A task holds one bounded chunk of texts, or one very long text, in memory at a time.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to the shared directory in ``spark.checkpoint.dir`` to tolerate executor loss.
"""
