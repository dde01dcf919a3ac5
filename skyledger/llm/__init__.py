"""Prepare text corpora for language-model training: clean, deduplicate, tokenise and pack.

The rest of the library doesn't depend on this package. Its operators follow these conventions
unless documented otherwise:

- Documents have an integer `doc_id` and a `text` column. Other columns are ignored regardless of
  name; operators that filter or transform documents pass them through.
- Null text is treated as an empty string. Rows with a null `doc_id` can't be referenced and are
  dropped.
- Texts are processed without truncation. Empty input produces an empty result with the usual
  schema.
"""
