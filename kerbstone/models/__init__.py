"""Tree-based accident severity models, the downstream consumers of the prepared data."""
