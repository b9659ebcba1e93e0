"""Operators that turn raw web text into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

* Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
* Long texts are processed in full. The only limit is that a text and its derived values must fit in one Spark row.
* Input columns may have any name. Columns added by an operator overwrite input columns of the same name.
* Intermediate tables are written to ``spark.checkpoint.dir``, and all randomness comes from hashing a seed with the
  data, so a task retried after executor loss produces the same rows.
"""
