"""Fixtures for the corpus operator tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Reduce parallelism, since task startup dominates the runtime on tables this small."""
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.leafNodeDefaultParallelism", "3")
