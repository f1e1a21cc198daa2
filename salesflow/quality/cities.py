"""Entity resolution for city names: map spelling variants to a canonical city."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    expr,
    length,
    regexp_replace,
)

from salesflow.functions.money import to_cents, from_cents
from salesflow.operators.components import connected_components, relabel
from salesflow.operators.joins import lookup_join
from salesflow.records.sellers import read_seller_versions
from salesflow.scratch import materialize, materialize_and_count
from salesflow.sources.tables import read_table

MIN_TYPO_LETTERS = 6
_DOMINANT_SHARE = 0.9


def resolve_cities(
    sellers: DataFrame, results: DataFrame, min_typo_letters: int = MIN_TYPO_LETTERS
) -> DataFrame:
    """Map every ``city`` and ``country`` in use to a ``resolved_city`` and ``resolved_country``.

    Within a country, names are merged if they differ only in case, spacing, punctuation, accents
    or Unicode form, or if they differ by one typo and the same seller has used both. Identical
    names in different countries are not merged. A name with no country is assigned to the city
    that accounts for nearly all its occurrences, if any. The most frequent spelling is canonical.

    Names shorter than ``min_typo_letters`` are excluded from fuzzy matching, because short names
    that differ by one letter are often different cities.
    """
    sellers = materialize(
        _with_normalized_keys(
            sellers.filter("city IS NOT NULL").groupBy("ssn", "city", "country").count()
        )
    )
    spellings = materialize(
        _with_normalized_keys(_aggregate_city_usage(sellers, results))
    )
    edges, edge_count = materialize_and_count(
        _find_typo_pairs(sellers, min_typo_letters)
    )
    spellings = spellings.withColumn("place", col("key"))
    if edge_count:
        spellings = relabel(spellings, "place", connected_components(edges))

    imputed = materialize(_impute_countries(spellings))
    canonical_cities = imputed.groupBy("place").agg(
        expr("min((country IS NULL, -(records + requests), city, country)) AS usual"),
        count("*").alias("spellings"),
        from_cents("sum(cents)").alias("resolved_amount"),
    )
    return lookup_join(imputed, canonical_cities, ["place"]).select(
        "city",
        "country",
        col("usual.city").alias("resolved_city"),
        col("usual.country").alias("resolved_country"),
        "spellings",
        "records",
        from_cents("cents").alias("total_amount"),
        "resolved_amount",
    )


def city_name_resolution(
    spark: SparkSession, data_dir: str, min_typo_letters: int = MIN_TYPO_LETTERS
) -> DataFrame:
    """Merge each city's spelling variants and report its stored sales before and after merging.

    Returns one row per ``city`` and ``country`` in the sellers or stored results, with the
    canonical city from ``resolve_cities``. Join it to the result table to prevent the city report
    from splitting one city or merging two distinct ones.
    """
    sellers = read_seller_versions(spark, data_dir, ("city", "country"))
    return resolve_cities(
        sellers, read_table(spark, data_dir, "stored_results"), min_typo_letters
    )


def _aggregate_city_usage(sellers: DataFrame, results: DataFrame) -> DataFrame:
    sales = results.filter("city IS NOT NULL").withColumn(
        "cents", to_cents("total_amount")
    )
    return (
        sales.unionByName(
            sellers.select("city", "country", "count"), allowMissingColumns=True
        )
        .groupBy("city", "country")
        .agg(
            count("cents").alias("records"),
            expr("zeroifnull(sum(count)) AS requests"),
            expr("zeroifnull(sum(cents)) AS cents"),
        )
    )


def _with_normalized_keys(spellings: DataFrame) -> DataFrame:
    """Normalize country and city to alphanumeric ``region``, ``name`` and a composite ``key``."""
    normalized = {
        name: regexp_replace(
            _normalize_text(column), r"[^\p{L}\p{M}\p{N}]|[\u0300-\u036f]", ""
        )
        for name, column in (("region", "country"), ("name", "city"))
    }
    return spellings.withColumns(normalized).withColumn(
        "key", concat_ws("/", "region", "name")
    )


def _normalize_text(column: str) -> Column:
    """Apply NFKD normalization, case folding and stroke removal. Nulls become empty strings.

    Uses a UDF because Spark has no built-in equivalent.
    """

    def normalize(text: str) -> str:
        letters = unicodedata.normalize("NFKD", text).casefold()
        return "".join(remove_stroke(letter) for letter in letters)

    def remove_stroke(letter: str) -> str:
        match = re.fullmatch(
            r"LATIN SMALL LETTER (\w) WITH STROKE", unicodedata.name(letter, "")
        )
        return match[1].lower() if match else letter

    @arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [normalize(text or "") for text in texts.to_pylist()], pa.string()
        )

    return normalize_udf(column)


def _find_typo_pairs(sellers: DataFrame, min_length: int) -> DataFrame:
    """Pair a seller's city names that match after deleting at most one character from each."""
    hashes = "transform(sequence(1, length(name) + 1), i -> xxhash64(overlay(name, '', i, 1)))"
    variants = sellers.filter(length("name") >= min_length).selectExpr(
        "ssn", "region", "key", f"explode(array_distinct({hashes})) AS variant"
    )
    blocking_keys = ["ssn", "region", "variant"]
    targets = variants.groupBy(*blocking_keys).agg(F.min("key").alias("target"))
    edges = lookup_join(variants, targets, blocking_keys).selectExpr(
        "key AS source", "target"
    )
    return edges.filter("source != target").distinct()


def _impute_countries(spellings: DataFrame) -> DataFrame:
    """Assign each name with no country to the city with a dominant share of its uses, if any."""
    usage_counts = (
        spellings.filter("region != ''")
        .groupBy("name", "place")
        .agg(expr("sum(records + requests) AS uses"))
    )
    dominant_city = f"IF(max(uses) >= {_DOMINANT_SHARE} * sum(uses), max_by(place, uses), NULL) AS home"
    joined = lookup_join(
        spellings, usage_counts.groupBy("name").agg(expr(dominant_city)), ["name"]
    )
    return joined.withColumn("place", expr("IF(region = '', nvl(home, place), place)"))
