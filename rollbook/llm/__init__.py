"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators share these conventions:

- They read only the columns named in their arguments, so other columns do not affect the result.
  Operators that add columns overwrite any existing column of the same name.
- Ids are integers. Words are delimited by whitespace: the space and U+0009 to U+000D.
- Intermediate results are materialized under ``spark.checkpoint.dir``, so only the current step
  is recomputed when an executor is lost.
- Empty input produces empty output.
"""
