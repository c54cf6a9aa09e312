"""Text preprocessing for language model training: scoring, filtering, deduplication and packing.

Every operator takes and returns DataFrames. Documents have an integer ``doc_id`` and a ``text``.
Unless an operator documents otherwise:

- Null text is treated as empty, and each text is always processed in full.
- Other columns are ignored regardless of their names, and empty input produces empty output.
- Per-document operators return one row per input row, regardless of its id.
- Cross-document operators deduplicate by id. Rows with a null id are dropped, and among rows that
  share an id, the one with the lexicographically greatest text is kept.

Spark handles partitioning, joins and grouping. Python receives Arrow batches of bounded size, so
task memory scales with the longest single text, not with the size of the corpus or of any group.
"""
