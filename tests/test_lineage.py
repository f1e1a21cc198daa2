"""Test lineage jobs against brute-force references."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from functools import cache
from itertools import pairwise
from time import monotonic

from salesflow.lineage import datasets, export, graph, reporting
from salesflow.lineage.runs import lineage_output_freshness
from salesflow.operators.decoding import decode
from salesflow.operators.profiling import count_path_presence
from salesflow.sources import topics
from tests import brute_force as bf
from tests.support import assert_rows_equal, collect_dicts, make_df, messages


def iter_dataset_references(tables):
    for event in tables.rows("lineage_events"):
        for direction in ("inputs", "outputs"):
            for entry in filter(None, event[direction] or []):
                if None not in (entry["namespace"], entry["name"]):
                    yield event, direction, (entry["namespace"], entry["name"]), entry[
                        "fields"
                    ]


def get_schema_history(tables):
    """Map each dataset to its (event_time, fields) pairs in chronological order."""

    def get_tiebreak_key(fields):
        signature = ",".join(
            f"{name or ''}:{data_type or ''}" for name, data_type in fields
        )
        return signature, [
            [(part is not None, part) for part in field] for field in fields
        ]

    schemas = defaultdict(lambda: defaultdict(list))
    for event, _, dataset, fields in iter_dataset_references(tables):
        if fields:
            schema = [
                (field["name"], field["type"]) if field else (None, None)
                for field in fields
            ]
            schemas[dataset][event["event_time"]].append(schema)
    return {
        dataset: [
            (time, max(candidates, key=get_tiebreak_key))
            for time, candidates in sorted(by_time.items())
        ]
        for dataset, by_time in schemas.items()
    }


def compute_hop_distances(tables):
    """Map each dataset to hop counts for all reachable datasets, including itself if in a cycle."""
    jobs = defaultdict(lambda: defaultdict(set))
    adjacency = {}
    for event, direction, dataset, _ in iter_dataset_references(tables):
        jobs[event["job_namespace"], event["job_name"]][direction].add(dataset)
        adjacency[dataset] = set()
    for job in jobs.values():
        for source in job["inputs"]:
            adjacency[source] |= job["outputs"]
    distances = {}
    for source, frontier in adjacency.items():
        distances[source], hops = {}, 1
        while frontier:
            distances[source] |= dict.fromkeys(frontier, hops)
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - distances[source].keys()
            hops += 1
    return distances


def test_lineage_dataset_fields(spark, tables):
    expected = [
        (*dataset, position, *field, history[-1][0])
        for dataset, history in get_schema_history(tables).items()
        for position, field in enumerate(history[-1][1])
    ]
    assert_rows_equal(datasets.lineage_dataset_fields(spark, tables.path), expected)


def test_lineage_schema_changes(spark, tables):
    def get_field_types(fields):
        return {
            name: data_type or ""
            for name, data_type in reversed(fields)
            if name is not None
        }

    expected = []
    for dataset, history in get_schema_history(tables).items():
        for (_, old_fields), (time, new_fields) in pairwise(history):
            old = get_field_types(old_fields)
            new = get_field_types(new_fields)
            for name in old | new:
                if old.get(name) != new.get(name):
                    change = (
                        "ADDED"
                        if name not in old
                        else "RETYPED" if name in new else "REMOVED"
                    )
                    expected.append(
                        (*dataset, time, name, change, old.get(name), new.get(name))
                    )
    assert_rows_equal(datasets.lineage_schema_changes(spark, tables.path), expected)


def test_lineage_stale_fields(spark, tables):
    messages_by_topic = {
        topics.INVOICE_TOPIC: tables.invoice_messages,
        topics.RESULT_TOPIC: tables.result_messages,
    }

    @cache
    def get_presence_stats(topic, path):
        documents = [m.doc for m in messages_by_topic[topic] if isinstance(m.doc, dict)]
        present_count = sum(bf.has_path(document, path) for document in documents)
        return len(documents), present_count, present_count == 0

    expected = [
        (namespace, name, path, *get_presence_stats(name, path))
        for (namespace, name), history in get_schema_history(tables).items()
        if name in messages_by_topic
        for path in dict(history[-1][1]).keys() - {None}
    ]
    assert_rows_equal(datasets.lineage_stale_fields(spark, tables.path), expected)


def test_path_presence_handles_arbitrary_field_names(spark):
    documents = [
        {
            "a": {"b": None, "c": {"d": {"e": 1}}},
            "list": [{"b": 1}],
            "text": '{"b": 1}',
        },
        {"a.b": 1, "a.c": {"d": 1}, "A": 1, "": {"": 1, "x y": 1}},
        {"a": {"": 1}},
        {},
    ]
    paths = [
        "a",
        "a",
        "A",
        "a.b",
        "a.c.d",
        "a.",
        "",
        ".",
        ".x y",
        "list.b",
        "text.b",
        "b",
    ]
    documents_df = decode(messages(spark, *enumerate(documents)))
    paths_df = make_df(spark, "path STRING", [(path,) for path in paths])
    single_matches = [
        (path, 1) for path in ("A", "a.b", "a.c.d", "a.", "", ".", ".x y")
    ]
    assert_rows_equal(
        count_path_presence(documents_df, paths_df),
        [(None, 4), ("a", 2), *single_matches],
    )
    assert_rows_equal(count_path_presence(documents_df, paths_df.limit(0)), [(None, 4)])


def test_path_presence_runtime_does_not_grow_with_path_count(spark):
    documents_df = decode(
        spark.range(20_000).selectExpr("to_json(named_struct('f0', id)) AS payload")
    )

    def measure_runtime(num_paths):
        paths_df = spark.range(num_paths).selectExpr("'f' || id AS path")
        start_time = monotonic()
        assert_rows_equal(
            count_path_presence(documents_df, paths_df),
            [(None, 20_000), ("f0", 20_000)],
        )
        return monotonic() - start_time

    baseline_seconds = measure_runtime(5)
    assert min(measure_runtime(2000), measure_runtime(2000)) < 3 * baseline_seconds + 2


def test_lineage_downstream_impact(spark, tables):
    expected = [
        (*source, *target, hops)
        for source, distances in compute_hop_distances(tables).items()
        for target, hops in distances.items()
        if target != source
    ]
    assert_rows_equal(graph.lineage_downstream_impact(spark, tables.path), expected)


def test_lineage_rebuild_order(spark, tables):
    distances = compute_hop_distances(tables)
    components = {
        a: frozenset([a, *(b for b in distances[a] if a in distances[b])])
        for a in distances
    }

    @cache
    def get_rebuild_stage(members):
        upstream = {
            a for a in distances if any(distances[a].get(b) == 1 for b in members)
        } - members
        return max(
            (get_rebuild_stage(components[source]) + 1 for source in upstream),
            default=0,
        )

    expected = [
        (
            *dataset,
            *min(members),
            len(members),
            dataset in distances[dataset],
            get_rebuild_stage(members),
        )
        for dataset, members in components.items()
    ]
    assert_rows_equal(graph.lineage_rebuild_order(spark, tables.path), expected)


def test_lineage_output_freshness(spark, tables):
    inputs = defaultdict(set)
    job_write_times = defaultdict(list)
    dataset_write_times = defaultdict(list)
    for event, direction, dataset, _ in iter_dataset_references(tables):
        job = event["job_namespace"], event["job_name"]
        if event["event_type"] not in ("RUNNING", "COMPLETE"):
            continue
        if direction == "inputs":
            inputs[job].add(dataset)
        else:
            job_write_times[job, dataset].append(event["event_time"])
            dataset_write_times[dataset].append(event["event_time"])

    expected = []
    for (job, dataset), times in job_write_times.items():
        input_writes = [
            (max(dataset_write_times[source]), *source)
            for source in inputs[job] & dataset_write_times.keys()
        ]
        latest_input_at, *source = max(input_writes, default=[None] * 3)
        lag_seconds = (
            max((latest_input_at - max(times)).total_seconds(), 0.0)
            if latest_input_at
            else 0.0
        )
        expected.append(
            (*job, *dataset, max(times), *source, latest_input_at, lag_seconds)
        )
    assert_rows_equal(lineage_output_freshness(spark, tables.path), expected)


def test_lineage_run_reporting(spark, tables):
    sources = "sales.raw.invoice.files.v1,sales.raw.sellers.webservice.v1,products.raw.postgres.v1"
    runs = [
        (
            "invoice-stream-processor",
            sources,
            "sales.processor.result.v1",
            tables.invoice_messages,
        ),
        (
            "result-consumer",
            "sales.processor.result.v1",
            "mydb.result_entity",
            tables.results,
        ),
    ]
    expected = []
    for job, inputs, outputs, processed in runs:
        expected += [
            (job, event_type, None, inputs, outputs, True)
            for event_type in ("START", "COMPLETE")
        ]
        expected += [
            (job, "RUNNING", message.id, inputs, outputs, False)
            for message in processed
        ]
    events_df = reporting.lineage_run_reporting(spark, tables.path)
    assert_rows_equal(events_df.drop("run_id", "event_time"), expected)

    events_by_run = bf.group_by(collect_dicts(events_df), lambda event: event["run_id"])
    assert len(events_by_run) == 2
    for run_events in events_by_run.values():
        times = {event["event_type"]: event["event_time"] for event in run_events}
        assert len({event["job_name"] for event in run_events}) == 1
        assert all(
            times["START"] <= event["event_time"] <= times["COMPLETE"]
            for event in run_events
        )


def test_events_are_exported_as_openlineage(spark, tmp_path):
    reporter = reporting.RunReporter(spark, str(tmp_path), reporting.PROCESSOR)
    reporter.start()
    (row,) = collect_dicts(
        export.to_openlineage(reporting.read_events(spark, str(tmp_path)))
    )
    event = json.loads(row["event_json"])
    assert (event["eventType"], event["run"]) == ("START", {"runId": reporter.run_id})
    assert event["eventTime"].endswith("Z")
    declared_fields = event["inputs"][0]["facets"]["schema"]["fields"]
    assert {"name": "seller.ssn", "type": "string"} in declared_fields


def test_lineage_event_export_preserves_datasets_and_timestamps(spark, tables):
    exported_counts = Counter()
    for row in collect_dicts(export.lineage_event_export(spark, tables.path)):
        event = json.loads(row["event_json"])
        assert datetime.fromisoformat(event["eventTime"]) == row["event_time"]
        for direction in ("inputs", "outputs"):
            for entry in event.get(direction, []):
                fields = (
                    entry["facets"]["schema"]["fields"] if "facets" in entry else []
                )
                dataset = entry["namespace"], entry["name"]
                exported_counts[
                    event["run"]["runId"], direction, dataset, len(fields)
                ] += 1
    assert exported_counts == Counter(
        (event["run_id"], direction, dataset, len(fields or []))
        for event, direction, dataset, fields in iter_dataset_references(tables)
    )


def test_reporting_is_optional_and_never_fails_job(spark, tmp_path, caplog):
    (tmp_path / "file").write_text("not a folder")
    for events_dir in (None, str(tmp_path / "file" / "events")):
        reporter = reporting.RunReporter(spark, events_dir, reporting.CONSUMER)
        reporter.start()
        reporter.handled(messages(spark, (0, "{}")))
        reporter.complete()
    assert sum("could not report" in message for message in caplog.messages) == 3
