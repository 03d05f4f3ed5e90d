"""Operators that turn raw text, pages, vectors and chat logs into LLM training data.

The rest of the library does not depend on this package. In addition to PySpark, it requires
`tokenizers`, `xxhash` and `zstandard` on every node.
"""
