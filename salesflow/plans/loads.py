"""Incremental loading from tables with monotonically increasing ids."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesflow.operators.ranking import compute_split_points

IdRange = tuple[int | None, int | None]


def split_id_ranges(df: DataFrame, id_col: str, num_loads: int) -> Iterator[IdRange]:
    """Split a backlog into id ranges of roughly equal size, so a failure affects only one load.

    The first range has no lower bound and the last has no upper bound.
    """
    split_points = compute_split_points(df, id_col, num_loads)
    return zip([None, *split_points], [*split_points, None])


def filter_id_range(
    df: DataFrame, id_col: str, above: int | None, up_to: int | None
) -> DataFrame:
    """Return rows with ids in ``(above, up_to]``. Parquet and JDBC sources push the bounds down."""
    if above is not None:
        df = df.filter(col(id_col) > above)
    if up_to is not None:
        df = df.filter(col(id_col) <= up_to)
    return df


def get_incremental_rows(
    source: DataFrame,
    high_water_mark: int | None,
    up_to: int | None,
    id_col: str = "id",
) -> tuple[DataFrame, int | None]:
    """Return the rows above the high-water mark and their maximum id, or None for the id if empty.

    The maximum is computed first and used as the upper bound, so rows inserted concurrently are
    deferred to the next load.
    """
    max_id = (
        filter_id_range(source, id_col, high_water_mark, up_to)
        .agg(F.max(id_col))
        .first()[0]
    )
    return filter_id_range(source, id_col, high_water_mark, max_id), max_id
