"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. Block ``j`` of a source with weight ``w`` is released
at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``, and every slot takes the
released block with the earliest deadline. After any number of slots, each source deviates from its
target share by less than one block. The schedule is periodic, so only one period is computed.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from salesflow.frames import literal_frame
from salesflow.llm.ordering import hash_range_bucket, with_start_offset
from salesflow.llm.rows import pack_row, read_corpus, unpack_row
from salesflow.operators.joins import lookup_join
from salesflow.scratch import materialize

# A mapping from source to weight, or a DataFrame with one ``weight`` per ``source``.
Weights = Mapping[str | None, float] | DataFrame

# Catch-all weights key for unlisted sources and rows with a null source.
OTHERS = None
SCHEDULE = (
    "target_weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "place",
    "in_mixture",
)

# Minimum turns per period for the lowest-weight source, to keep its rounding error small.
_MIN_TURNS = 100
_TURNS_PER_BATCH = 2**16


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all documents, weighting each source by the square root of its document count."""
    docs = read_corpus(spark, data_dir).select("doc_id", "source")
    return mix_sources(docs, compute_temperature_weights(docs))


def compute_temperature_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute a ``weight`` per ``source``: its document count raised to ``exponent``.

    Rows with a null source are treated as a single source.
    """
    return docs.groupBy("source").agg(F.pow(count("*"), exponent).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 4,
    size: Column | None = None,
    slots: int | None = None,
    seed: int = 0,
    resolution: int = 10_000,
    may_run_out: float = 0.0,
) -> DataFrame:
    """Assign each row a ``slot`` in the mixture and an offset (``place``) in that slot's block.

    Blocks hold ``block_size`` rows, or that many units of ``size`` if given (e.g. tokens; nulls and
    values below 1 count as 1). A row belongs to the ``block`` in which it starts. Weights are
    relative. ``target_weight`` reports them after rounding to whole turns per period. A period has
    about ``resolution`` slots, or more if needed to give the lowest-weight source 100 turns.

    Rows are ``in_mixture`` up to the first slot whose source is exhausted, which happens early for
    a tiny source. Sources with a combined weight fraction of at most ``may_run_out`` leave their
    remaining slots empty instead of ending the mixture. If ``slots`` is given instead, sources
    repeat as often as needed, and ``epoch`` increments on each pass over their rows.

    Leftover rows are still returned; rows from a source with no weight have a null schedule.
    Deadline ties are broken by source sort order. Duplicate rows and null ids or texts are
    scheduled normally, and empty input produces empty output.
    """
    if block_size < 1 or not 0 <= may_run_out < 1:
        raise ValueError(
            "block_size must be positive, and may_run_out at least 0 and under 1"
        )
    sources = _assign_stream_ids(docs, weights)
    shares = sources.filter("weight > 0").select("stream", _share(sources, resolution))
    period = shares.agg(F.sum("share")).first()[0] or 0
    default_stream = (
        sources.filter("source IS NULL")
        .selectExpr("coalesce(max(stream), -1)")
        .first()[0]
    )

    size = lit(1) if size is None else greatest(size, lit(1))
    packed = pack_row(docs, source=col("source"), size=size.cast("long"))
    packed = lookup_join(packed, sources, ["source"]).selectExpr(
        "row", f"coalesce(stream, {default_stream}) AS stream", "size"
    )
    totals = packed.groupBy("stream").agg(F.sum("size").alias("total"))
    n_blocks = expr(f"(zeroifnull(total) + {block_size - 1}) DIV {block_size}")
    streams = materialize(
        shares.join(totals, "stream", "left").withColumn("blocks", n_blocks)
    )
    if slots is None:
        schedule = _build_slot_schedule(streams, expr("least(share, blocks + 1)"))
        slots = _find_mixture_end(streams, schedule, period, may_run_out)
        streams = streams.withColumn("wanted", lit(0))
    else:
        schedule = _build_slot_schedule(streams, col("share"))
        required_blocks = expr(
            f"sum(({slots + period - 1} - first_slot) DIV {period}) AS wanted"
        )
        streams = materialize(
            streams.join(schedule.groupBy("stream").agg(required_blocks), "stream")
        )

    shuffle_hash = xxhash64(lit(seed), "row.doc_id")
    tiebreaker = xxhash64("row.text" if "text" in docs.columns else "row.source")
    order = [shuffle_hash, tiebreaker, "size"]
    with_offsets = with_start_offset(
        packed,
        ["stream"],
        hash_range_bucket(packed, shuffle_hash, tiebreaker),
        order,
        col("size"),
    )
    last_epoch = f"greatest((wanted * {block_size} - start - 1) DIV total, 0)"
    with_blocks = (
        lookup_join(with_offsets, streams, ["stream"])
        .withColumn("epoch", expr(f"explode(sequence(0, int({last_epoch})))"))
        .withColumn("offset", expr("epoch * total + start"))
        .selectExpr("*", f"offset DIV {block_size} AS block", "block % share AS turn")
    )
    scheduled = lookup_join(with_blocks, schedule, ["stream", "turn"]).selectExpr(
        "row",
        f"try_divide(share, {period}) AS target_weight",
        "epoch",
        "block",
        f"block * {period} DIV share AS release",
        f"((block + 1) * {period} + share - 1) DIV share AS deadline",
        f"block DIV share * {period} + first_slot AS slot",
        f"offset % {block_size} AS place",
        f"coalesce(slot < {slots}, false) AS in_mixture",
    )
    return unpack_row(scheduled, *SCHEDULE)


def select_ordered_mixture(
    docs: DataFrame, weights: Weights, **mix_options
) -> DataFrame:
    """Return only the rows that ``mix_sources`` selects, unchanged and in mixture order."""
    packed = docs.select(
        "doc_id", "source", xxhash64("text").alias("text"), struct("*")
    )
    mixed = mix_sources(
        packed.toDF("doc_id", "source", "text", "row"), weights, **mix_options
    )
    return unpack_row(mixed.filter("in_mixture").orderBy("slot", "place"))


def build_pfair_schedule(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in a period of ``sum(shares)`` slots."""
    slots_by_source = [[] for _ in shares]
    for source, _turn, slot in _iter_pfair_turns(shares):
        slots_by_source[source].append(slot)
    return slots_by_source


def _iter_pfair_turns(shares: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(source, turn, slot)`` for one period, in slot order."""
    period = sum(shares)
    pending = [(0, source, 0) for source in range(len(shares))]
    released = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _release, source, turn = heappop(pending)
            heappush(
                released, (-(-(turn + 1) * period // shares[source]), source, turn)
            )
        _deadline, source, turn = heappop(released)
        heappush(pending, ((turn + 1) * period // shares[source], source, turn + 1))
        yield source, turn, slot


def _assign_stream_ids(docs: DataFrame, weights: Weights) -> DataFrame:
    """Materialize and validate the weights, assigning ``stream`` ids in source order."""
    if not isinstance(weights, DataFrame):
        records = [
            {"source": name, "weight": float(weight)}
            for name, weight in weights.items()
        ]
        schema = f"source {dict(docs.dtypes)['source']}, weight DOUBLE"
        weights = literal_frame(docs.sparkSession, records, schema)
    ordered = weights.repartition(1).sortWithinPartitions(asc_nulls_last("source"))
    stream_id_sql = "monotonically_increasing_id() AS stream"
    sources = materialize(
        ordered.selectExpr("source", "double(weight) AS weight", stream_id_sql)
    )
    valid_source_sql = (
        "CASE WHEN weight >= 0 AND weight < double('inf') THEN struct(source) END"
    )
    if sources.selectExpr(f"count(DISTINCT {valid_source_sql}) < count(*)").first()[0]:
        raise ValueError(
            "weights must be finite and not negative, and one for each source"
        )
    return sources


def _share(sources: DataFrame, resolution: int) -> Column:
    """Return an expression for each source's number of turns per period."""
    total_weight, min_weight = (
        sources.filter("weight > 0").agg(F.sum("weight"), F.min("weight")).first()
    )
    scale = (
        max(resolution / total_weight, _MIN_TURNS / min_weight) if total_weight else 0.0
    )
    return bround(col("weight") * scale).cast("long").alias("share")


def _build_slot_schedule(streams: DataFrame, n_turns: Column) -> DataFrame:
    """Materialize the ``first_slot`` of each stream's first ``n_turns`` turns.

    Each slot depends on the previous ones, so a single task computes the period, keeping one entry
    per stream in memory.
    """

    def generate_schedule(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stream_ids, shares, turn_limits = columns = [], [], []
        for batch in batches:
            for column, values in zip(columns, batch.columns):
                column += values.to_pylist()
        turns = _iter_pfair_turns(shares)
        entries = (
            (stream_ids[i], turn, slot)
            for i, turn, slot in turns
            if turn < turn_limits[i]
        )
        for chunk in batched(islice(entries, sum(turn_limits)), _TURNS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["stream", "turn", "first_slot"]
            )

    ordered = (
        streams.select("stream", "share", n_turns)
        .repartition(1)
        .sortWithinPartitions("stream")
    )
    return materialize(
        ordered.mapInArrow(
            generate_schedule, "stream BIGINT, turn BIGINT, first_slot BIGINT"
        )
    )


def _find_mixture_end(
    streams: DataFrame, schedule: DataFrame, period: int, may_run_out: float
) -> int:
    """Return the first slot at which exhausted sources exceed ``may_run_out`` of the weight."""
    exhausted = (
        streams.withColumn("turn", expr("blocks % share"))
        .join(schedule, ["stream", "turn"])
        .selectExpr("share", f"blocks DIV share * {period} + first_slot AS slot")
        .withColumn("run_out", F.sum("share").over(Window.orderBy("slot")))
    )
    return (
        exhausted.filter(col("run_out") > may_run_out * period)
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
