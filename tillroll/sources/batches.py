"""Appending extract deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def combine_extract_batches(*batches: DataFrame) -> DataFrame:
    """Append deliveries by column name, keeping every row (copies included).

    A pure union: no shuffle, no de-duplication, values untouched. A column
    missing from one delivery is filled with null.
    """
    if not batches:
        raise ValueError("at least one delivery is needed")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


COMBINE_EXTRACT_BATCHES_SQL = """
SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM late_invoice_lines"""
