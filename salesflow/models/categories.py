"""Product category classification from product names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    ln,
    log1p,
    size,
)

from salesflow.functions.text import is_not_blank
from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import keep_last
from salesflow.records.products import VERSION_COLUMNS, extract_catalog_versions
from salesflow.scratch import materialize
from salesflow.sources.tables import read_table

# Tokenize into runs of letters, so that "512GB" yields the unit "gb".
_EXPLODE_WORDS_SQL = r"explode(array_distinct(regexp_extract_all(lower(name), r'[\p{L}\p{M}]+', 0))) AS word"


def predict_categories(training: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to each ``sku`` using naive Bayes on the words in its name.

    The model is stored as two count tables, so it scales to any vocabulary size. Only categories
    that share a word with the name are candidates. A name with no known words falls back to the
    most frequent category.
    """
    word_counts = materialize(
        training.selectExpr("category", _EXPLODE_WORDS_SQL)
        .groupBy("word", "category")
        .count()
    )
    category_sizes = training.groupBy("category").agg(count("*").alias("size"))
    category_totals = (
        word_counts.groupBy("category")
        .agg(F.sum("count").alias("total"))
        .join(category_sizes, "category")
    )
    vocab_size = word_counts.agg(count_distinct("word")).scalar()
    fallback_category = category_sizes.agg(
        expr("min((-size, category)).category")
    ).scalar()

    known_word_count = size(collect_set("word").over(Window.partitionBy("sku")))
    evidence = (
        products.selectExpr("sku", _EXPLODE_WORDS_SQL)
        .join(word_counts, "word")
        .withColumn("words", known_word_count)
        .groupBy("sku", "words", "category")
        .agg(F.sum(log1p("count")).alias("evidence"))
    )
    neg_log_posterior = (
        col("words") * ln(col("total") + vocab_size) - col("evidence") - ln("size")
    )
    predictions = (
        lookup_join(evidence, category_totals, ["category"])
        .withColumn("cost", F.round(neg_log_posterior, 9))
        .groupBy("sku")
        .agg(expr("min((cost, category)).category AS best"))
    )
    predicted_category = coalesce("best", fallback_category).alias("predicted_category")
    return products.join(predictions, "sku", "left").select(
        *products.columns, predicted_category
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each unlabelled product.

    ``predicted_category`` depends only on the product name. For evaluation, 20% of the labelled
    products are held out and also predicted, with ``split`` set to ``test``.
    """
    versions = extract_catalog_versions(read_table(spark, data_dir, "product_rows"))
    split_sql = f"""CASE WHEN NOT {is_not_blank("category")} THEN 'unlabelled'
        WHEN offset_no % 5 = 0 THEN 'test' ELSE 'train' END AS split"""
    latest_versions = keep_last(versions.select(*VERSION_COLUMNS), ["sku"])
    products = materialize(
        latest_versions.selectExpr("sku", split_sql, "name", "category")
    )
    return predict_categories(
        products.filter("split = 'train'"), products.filter("split != 'train'")
    )
