"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import EDGE_CASE_TEXTS, prose

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row score kept label place fingerprint group block tokens ids count host path verdict features "
    "content offset length file bucket rank part digest n_rows _position _table_key_0"
).split()


@pytest.fixture(scope="session")
def cluttered(table):
    """Return a factory like `table` that adds columns whose names could collide with the operators' own."""

    def create_df(schema, records):
        return table(schema, records).withColumns(
            {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
        )

    return create_df


@pytest.fixture(scope="session")
def documents(cluttered):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda records: cluttered("doc_id bigint, text string", records)


@pytest.fixture(scope="session")
def odd_records():
    """Return (doc_id, text) pairs with edge-case and very long texts, a duplicate row, a duplicate ID and a null ID."""
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(2, 30_000), "x" * 5_000]
    return [
        *enumerate(texts),
        (3, "one"),
        (4, "Another text under a used id"),
        (None, prose(3)),
    ]
