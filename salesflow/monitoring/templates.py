"""Template mining for log messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, regexp_replace, trim

from salesflow.functions.masking import mask_json_objects
from salesflow.functions.times import DAY, seconds_between
from salesflow.operators.joins import lookup_join
from salesflow.scratch import materialize
from salesflow.sources.tables import read_payloads, read_table

WILDCARD = "<*>"

# Preprocessing of obvious parameters: strip the "time - logger - " header, and replace embedded
# JSON documents and words containing a digit with a wildcard.
_HEADER_PATTERN = r"^\d{4}-\d\d-\d\d[ T][\d:.,]+Z? - \S+ - "
_WORD_WITH_DIGIT_PATTERN = r"(?U)(?<![\w-])(?=[\w-]*?\d)[\w-]++(?:[.:,]\d[\w-]*+)*+"

_TOKEN_PATTERN = r"r'(?U)<\*>|[\w-]+|[^\w-]'"
_IS_WORD = r"token RLIKE r'\p{L}'"


def extract_message_templates(
    lines_df: DataFrame, min_variants: int = 6, min_keyword_ratio: float = 0.25
) -> DataFrame:
    """Return the line count, error count, time range and earliest example of each ``template``.

    Lines are deduplicated into messages after masking the obvious parameters. Messages are then
    clustered by token count and most frequent word. If a cluster has at least ``min_variants``
    distinct words at a position, those are parameters too, except any used by at least
    ``min_keyword_ratio`` of its messages. A message that would have more than half of its words
    masked is left unchanged, so that a new message type is not merged into an existing template.
    """
    messages_df = materialize(_aggregate_masked_messages(lines_df)).selectExpr(
        "*", f"regexp_extract_all(message, {_TOKEN_PATTERN}, 0) AS tokens"
    )
    words_df = messages_df.selectExpr(
        "id", "size(tokens) AS length", "posexplode(tokens) AS (place, token)"
    ).filter(_IS_WORD)
    parameters_df = _find_parameter_positions(
        materialize(_with_family(words_df)), min_variants, min_keyword_ratio
    )
    mask_token_sql = (
        f"(token, place) -> IF(array_contains(places, place), '{WILDCARD}', token)"
    )
    return (
        messages_df.join(parameters_df, "id", "left")
        .groupBy(
            expr(f"array_join(transform(tokens, {mask_token_sql}), '') AS template")
        )
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("error_lines").alias("error_lines"),
            F.min("first.ts").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("first")["line"].alias("example"),
        )
    )


def log_message_templates(
    spark: SparkSession, data_dir: str, new_seconds: int = DAY
) -> DataFrame:
    """Mine log templates; ``is_new`` flags those first seen in the logs' last ``new_seconds``.

    Returns one row per ``template``, with ``<*>`` in place of the variable parts, along with its
    line count, error count and an example. Every line is assigned to exactly one template.
    """
    latest_ts = read_table(spark, data_dir, "log_lines").agg(F.max("ts")).scalar()
    return (
        extract_message_templates(read_payloads(spark, data_dir, "log_lines"))
        .withColumn("present", latest_ts)
        .withColumn("is_new", seconds_between("first_seen", "present") < new_seconds)
        .drop("present")
    )


def _aggregate_masked_messages(lines_df: DataFrame) -> DataFrame:
    message = regexp_replace(mask_json_objects("line", WILDCARD), _HEADER_PATTERN, "")
    message = regexp_replace(message, _WORD_WITH_DIGIT_PATTERN, WILDCARD)
    return (
        lines_df.groupBy(trim(regexp_replace(message, r"\s+", " ")).alias("message"))
        .agg(
            count("*").alias("lines"),
            expr("count_if(lower(labels.level) = 'error') AS error_lines"),
            expr("min((ts, line)) AS first"),
            F.max("ts").alias("last_seen"),
        )
        .withColumn("id", expr("unhex(sha2(message, 256))"))
    )


def _with_family(words_df: DataFrame) -> DataFrame:
    """Add the cluster ID ``family``: a hash of message length and most frequent (position, word)."""
    word_keys = ["length", "place", "token"]
    word_counts_df = lookup_join(
        words_df, words_df.groupBy(*word_keys).count(), word_keys
    )
    clusters_df = word_counts_df.groupBy("id").agg(
        expr("max_by(xxhash64(length, place, token), (count, -place)) AS family")
    )
    return words_df.join(clusters_df, "id").drop("length")


def _find_parameter_positions(
    words_df: DataFrame, min_variants: int, min_keyword_ratio: float
) -> DataFrame:
    """Return parameter positions (``places``) for messages with at most half their words masked."""
    position_keys = ["family", "place"]
    variants_df = words_df.groupBy(*position_keys, "token").agg(
        count("*").alias("uses")
    )
    position_stats_df = variants_df.groupBy(*position_keys).agg(
        count("*").alias("variants"), F.sum("uses").alias("all_uses")
    )
    is_parameter = (
        f"variants >= {min_variants} AND uses < {min_keyword_ratio} * all_uses"
    )
    return (
        lookup_join(
            lookup_join(words_df, variants_df, [*position_keys, "token"]),
            position_stats_df,
            position_keys,
        )
        .groupBy("id")
        .agg(
            expr(f"collect_list(IF({is_parameter}, place, NULL)) AS places"),
            count("*").alias("words"),
        )
        .filter("2 * size(places) <= words")
        .drop("words")
    )
