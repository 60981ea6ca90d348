"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in sitecast depends on this package. All operators follow the same conventions: extra input columns pass
through, output columns overwrite input columns of the same name, and an empty input produces an empty result with the
usual schema.
"""
