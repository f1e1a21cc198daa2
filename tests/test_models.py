"""Tests for the ML jobs: output structure on any input and model quality on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd

from salesflow.models.anomalies import score_anomalies, invoice_anomaly_scores
from salesflow.models.categories import predict_categories, product_category_model
from salesflow.models.forecast import city_sales_forecast, forecast_sales
from salesflow.models.overdue import (
    OverdueModel,
    build_invoice_features,
    overdue_risk_model,
)
from salesflow.models.recommendations import buyer_recommendations
from salesflow.models.segments import seller_segments
from salesflow.records.invoices import parse_invoices, read_invoices
from tests import awkward
from tests import brute_force as bf
from tests.support import (
    assert_rows_equal,
    at,
    collect_dicts,
    messages,
    load_stored_tables,
    collect_tuples,
)


def test_overdue_risk_covers_pending_and_held_out_invoices(spark, tables):
    labels = {"OVERDUE": 1, "PAID": 0}
    expected = [
        (
            i.invoice_id,
            "test" if i.status in labels else "pending",
            labels.get(i.status),
            True,
        )
        for i in tables.current_invoices
        if i.status == "PENDING" or (i.status in labels and i.id % 5 == 0)
    ]
    scores = overdue_risk_model(spark, tables.path)
    assert_rows_equal(scores.withColumn("risk", scores.risk.between(0, 1)), expected)


def test_overdue_model_auc_calibration_and_save_load_round_trip(
    spark, sample, tmp_path
):
    scores = overdue_risk_model(spark, sample.path, str(tmp_path))
    test_pdf = pd.DataFrame(collect_dicts(scores.where("split = 'test'")))
    overdue, paid = (
        test_pdf.risk[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    assert (overdue[:, None] > paid).mean() > 0.72
    assert abs(test_pdf.risk.mean() - test_pdf.label.mean()) < 0.05

    features = build_invoice_features(read_invoices(spark, sample.path)).where(
        "status = 'PENDING'"
    )
    reloaded_scores = (
        OverdueModel.load(spark, str(tmp_path))
        .score(features)
        .select("invoice_id", "risk")
    )
    assert_rows_equal(
        reloaded_scores,
        collect_tuples(scores.where("split = 'pending'").select("invoice_id", "risk")),
    )


def test_predicted_categories_come_from_training_labels(spark, tables):
    latest_products = [versions[-1].doc for versions in tables.catalog.values()]
    splits = bf.group_by(
        latest_products,
        lambda p: (
            "unlabelled"
            if bf.is_blank(p["category"])
            else "train" if p["id"] % 5 else "test"
        ),
    )
    train_labels = {product["category"] for product in splits.pop("train", [])} or {
        None
    }
    expected = [
        (p["sku"], split, p["name"], p["category"])
        for split in splits
        for p in splits[split]
    ]
    predictions = product_category_model(spark, tables.path)
    assert_rows_equal(predictions.drop("predicted_category"), expected)
    assert {
        row["predicted_category"] for row in collect_dicts(predictions)
    } <= train_labels


def test_category_model_meets_accuracy_threshold(spark):
    test_rows = collect_dicts(
        product_category_model(spark, load_stored_tables("sf0.1").path).where(
            "split = 'test'"
        )
    )
    assert (
        np.mean([row["predicted_category"] == row["category"] for row in test_rows])
        >= 0.85
    )


def test_forecast_has_a_row_per_city_and_held_out_day(spark, tables):
    sales = defaultdict(list)
    for row in tables.rows("stored_results"):
        if row["city"] is not None and row["processed_at"] > 0:
            sales[row["city"], row["processed_at"] // 86_400_000].append(
                row["total_amount"]
            )
    days = [day for _, day in sales] or [0]
    test_days = range(max(days) - 13, max(days) + 1)
    expected = []
    for city, keys in bf.group_by(
        [key for key in sales if key[1] not in test_days], lambda k: k[0]
    ).items():
        mean = bf.sum_money(amount for key in keys for amount in sales[key]) / (
            test_days[0] - min(days)
        )
        for day in test_days:
            date = bf.EPOCH.date() + timedelta(day)
            expected.append((city, date, bf.sum_money(sales[city, day]), mean))
    forecast = city_sales_forecast(spark, tables.path)
    assert_rows_equal(forecast.drop("forecast_amount"), expected)
    assert all(math.isfinite(row["forecast_amount"]) for row in collect_dicts(forecast))


def test_forecast_outperforms_mean_baseline(spark):
    forecast_pdf = pd.DataFrame(
        collect_dicts(city_sales_forecast(spark, load_stored_tables("sf0.1").path))
    )
    sse = (
        forecast_pdf[["forecast_amount", "baseline_amount"]]
        .sub(forecast_pdf.actual_amount, axis=0)
        .pow(2)
        .sum()
    )
    assert sse.forecast_amount <= 0.9 * sse.baseline_amount


def test_forecast_has_no_leakage_from_held_out_days(spark, tmp_path_factory):
    def run_forecast(test_amount):
        rows = [
            (
                day,
                None,
                None,
                "Aster",
                None,
                None,
                test_amount if day >= 46 else day % 7.0,
                millis,
            )
            for day, millis in enumerate(
                bf.to_epoch_millis(at(days=day)) for day in range(60)
            )
        ]
        data_dir = awkward.write(
            tmp_path_factory.mktemp("sales"), {"stored_results": rows}
        )
        return city_sales_forecast(spark, data_dir).select("day", "forecast_amount")

    assert_rows_equal(run_forecast(1.0), collect_tuples(run_forecast(1e6)))


def test_forecast_handles_any_history_length(spark):
    def run_forecast(num_days, amount_sql):
        sales = spark.range(num_days).selectExpr(
            "'A' city", "id day_no", f"{amount_sql} total_amount"
        )
        forecast_df = forecast_sales(sales, 0, num_days - 1, 7).orderBy("day_no")
        return [row["forecast_amount"] for row in collect_dicts(forecast_df)]

    assert np.allclose(run_forecast(800, "10D"), 10) and np.allclose(
        run_forecast(1, "10D"), 10
    )
    downtrend_forecast = run_forecast(800, "IF(id < 70, 20D, 10D)")
    assert downtrend_forecast[-1] < 9.9
    peak_amount, *other_amounts = run_forecast(21, "IF(id % 7 = 0, 30D, 10D)")
    assert peak_amount > 2 * max(other_amounts)


def test_category_model_handles_large_vocabulary(spark):
    word_sql = "translate(string(id), '0123456789', 'abcdefghij')"
    products = spark.range(270_000).selectExpr(
        "id sku", f"{word_sql} name", "string(id % 3) category"
    )
    assert (
        predict_categories(products, products)
        .where("predicted_category != category")
        .isEmpty()
    )


def test_segments_include_features_for_each_eligible_seller(spark, tables):
    expected = [
        (
            ssn,
            len(invoices),
            sum(len(invoice.lines) for invoice in invoices) / len(invoices),
            float(sum(abs(invoice.amount) for invoice in invoices) / len(invoices)),
            sum(invoice.number("discount") > 0 for invoice in invoices) / len(invoices),
            True,
        )
        for ssn, invoices in bf.group_by(
            tables.current_invoices, lambda invoice: invoice.ssn
        ).items()
        if ssn is not None and len(invoices) >= 5
    ]
    segments = seller_segments(spark, tables.path)
    assert_rows_equal(
        segments.withColumn("segment", segments.segment.between(0, 3)), expected
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    sellers = pd.DataFrame(collect_dicts(seller_segments(spark, sample.path)))
    features = np.log1p(sellers[["mean_lines", "mean_amount"]]).assign(
        share=sellers.discount_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(sellers.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == sellers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), sellers.segment].sum()
        <= 0.45 * features.size
    )


def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(
    spark, tables, sample
):
    for dataset in {tables.path: tables, sample.path: sample}.values():
        train_skus, test_pairs = defaultdict(set), set()
        for invoice in dataset.invoices:
            buyer = invoice.text("buyer.ssn")
            for sku, _ in invoice.lines if buyer is not None else []:
                if dataset.invoices[-1].at - invoice.at < timedelta(28):
                    test_pairs.add((buyer, sku))
                else:
                    train_skus[buyer].add(sku)
        buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
        popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

        recs_by_buyer = bf.group_by(
            sorted(collect_tuples(buyer_recommendations(spark, dataset.path))),
            lambda r: r[0],
        )
        assert recs_by_buyer.keys() <= train_skus.keys()
        hits = baseline_hits = 0
        for buyer, purchased in train_skus.items():
            baseline_skus = [
                sku
                for sku in popular_skus[: len(purchased) + 5]
                if sku not in purchased
            ][:5]
            rows = recs_by_buyer.get(buyer, [])
            assert [row[1] for row in rows] == list(range(1, len(baseline_skus) + 1))
            assert len(
                {row[2] for row in rows if row[2] in buyer_counts} - purchased
            ) == len(rows)
            assert [row[3] for row in rows] == sorted(
                (row[3] for row in rows), reverse=True
            )
            assert all(
                hit == ((buyer, sku) in test_pairs) for _, _, sku, _, hit in rows
            )
            hits += sum(row[4] for row in rows)
            baseline_hits += sum((buyer, sku) in test_pairs for sku in baseline_skus)
        assert len(train_skus) < 500 or hits >= 1.5 * baseline_hits


def test_every_invoice_gets_an_anomaly_score(spark, tables):
    scores = invoice_anomaly_scores(spark, tables.path)
    validity_df = scores.selectExpr("offset_no", "score >= 0 AND score < double('inf')")
    assert_rows_equal(validity_df, [(invoice.id, True) for invoice in tables.invoices])


def test_injected_anomalies_score_highest(spark):
    def make_invoice(
        invoice_id, seller, total, hour=10, buyer="regular", skus=("A", "B")
    ):
        parties = {"seller": {"ssn": seller}, "buyer": {"ssn": buyer}}
        items = [{"itemId": sku} for sku in skus]
        return 48 + hour, {
            "invoiceId": invoice_id,
            "total": total,
            "items": items,
            **parties,
        }

    inliers = [make_invoice("usual", "small", 100 + n) for n in range(60)]
    inliers += [
        make_invoice("usual", "large", 90_000 + n, 2, "other", ("Z",))
        for n in range(60)
    ]
    anomalies = [
        make_invoice("amount", "small", 90_000),
        make_invoice("timing", "small", 100, hour=2),
        make_invoice("buyer", "small", 100, buyer="other"),
        make_invoice("items", "small", 100, skus=("Y", "Z")),
        make_invoice("line_count", "small", 100, skus=("A", "B") * 50),
    ]
    scores = score_anomalies(parse_invoices(messages(spark, *inliers, *anomalies)))
    top_df = (
        scores.orderBy(scores.score.desc())
        .limit(len(anomalies))
        .select("invoice_id", "reason")
    )
    assert_rows_equal(
        top_df, [(document["invoiceId"],) * 2 for _, document in anomalies]
    )


def test_anomaly_scoring_parallelism_scales_with_input_size(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    invoices = spark.range(1000 * parallelism).selectExpr(
        "id AS offset_no",
        "string(id) AS invoice_id",
        "IF(id % 2 = 0, 'hot', string(nullif(id % 51, 0))) AS seller_ssn",
        "string(nullif(id * id % 7, 0)) AS buyer_ssn",
        "double(id % 97) AS amount",
        "array('A', string(id * id % 13)) AS skus",
        "timestamp_seconds(id * 600) AS arrived_at",
    )
    expected = collect_tuples(score_anomalies(invoices))
    monkeypatch.setattr("salesflow.models.anomalies.VALUES_PER_TASK", 250 * 6)
    rows_with_partition_id = collect_tuples(
        score_anomalies(invoices).selectExpr("spark_partition_id()", "*")
    )
    assert sorted(row[1:] for row in rows_with_partition_id) == sorted(expected)
    assert max(Counter(row[0] for row in rows_with_partition_id).values()) < 400
