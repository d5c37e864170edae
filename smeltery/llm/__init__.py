"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Unless documented otherwise, null text is
treated as empty, duplicate rows are separate documents, and empty input produces empty output.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
