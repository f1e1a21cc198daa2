"""Multiplexing of streams into one query, so a single checkpoint defines each batch's contents."""

from functools import reduce

from pyspark.sql import DataFrame


def multiplex(**streams: DataFrame) -> DataFrame:
    """Union streams with different schemas. Spark polls them in the order given.

    Each row keeps ``arrived_at`` and nests its fields in a struct column named after its input.
    """
    tagged = (
        stream.selectExpr(f"'{name}' AS input", "arrived_at", f"struct(*) AS {name}")
        for name, stream in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def select_input(df: DataFrame, name: str) -> DataFrame:
    """Return the rows of one multiplexed input with their original schema."""
    return df.filter(f"input = '{name}'").select(f"{name}.*")
