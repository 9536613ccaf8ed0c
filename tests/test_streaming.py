"""Streams that are stopped, redelivered to and made to repeat a batch still end up exact."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from regulars import cli
from regulars.plans import streams, streams_sql
from regulars.schema import FEED_COLUMNS
from regulars.sources import live_tables
from regulars.sources.live_tables import LiveTable
from regulars.sources.tables import label_rows, order_log, get_table_path
from regulars.sources.workspace import Workspace
from regulars.streaming import checkout, customers, landing, models
from regulars.streaming.runner import read_stream
from tests.compare import assert_same_rows, run_duckdb
from tests.samples import SCHEMAS, make_arrow_table, make_dataframe, message, order

# Each job with its final table in SQL and the static inputs before and after its stream.
JOBS = {
    checkout.track_failure_rates: (streams_sql.FAILURE_RATES, [], []),
    checkout.track_retry_sessions: (streams_sql.RETRY_SESSIONS, [], []),
    customers.track_customer_totals: (streams_sql.CUSTOMER_TOTALS, [], []),
    customers.track_monthly_activity: (
        streams_sql.CURRENT_MONTHLY_ACTIVITY,
        [order_log],
        [],
    ),
    customers.track_returns: (streams_sql.RETURNED_CUSTOMERS, [order_log], []),
    models.track_model_quality: (streams_sql.MODEL_QUALITY, [], [label_rows]),
}


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


def split_table_in_half(data_dir: str, name: str):
    table = pq.read_table(get_table_path(data_dir, name))
    return table[: len(table) // 2], table[len(table) // 2 :]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_batch_that_fails_after_writing_is_counted_once(
    spark, awkward_dir, workspace, inbox, monkeypatch, job
):
    sql, before, after = JOBS[job]
    source = "past_predictions" if after else "order_feed"

    def catch_up():
        stream = read_stream(spark, str(inbox), SCHEMAS[source], files_per_batch=1)
        inputs = [
            *(read(spark, awkward_dir) for read in before),
            stream,
            *(read(spark, awkward_dir) for read in after),
        ]
        return job(*inputs, workspace).finish()

    store = LiveTable.add

    def store_then_fail(table, batch, changes):
        store(table, batch, changes)
        raise RuntimeError("stopped between the write and the checkpoint")

    first, second = split_table_in_half(awkward_dir, source)
    pq.write_table(second, inbox / "1.parquet")
    catch_up()
    pq.write_table(first, inbox / "2.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "add", store_then_fail)
        catch_up()
    assert_same_rows(catch_up(), run_duckdb(awkward_dir, sql))


def test_landing_resumes_and_sets_unknown_kinds_aside(
    spark, awkward_dir, workspace, inbox
):
    first, second = split_table_in_half(awkward_dir, "order_feed")
    for number, delivery in enumerate((first, second, first)):
        pq.write_table(delivery, inbox / f"{number}.parquet")
        landed = landing.land_orders(
            read_stream(spark, str(inbox), FEED_COLUMNS, 1), workspace
        ).finish()
    assert_same_rows(landed, run_duckdb(awkward_dir, streams_sql.LANDED_ORDERS))
    assert Path(
        workspace.folder("tables", "landed_orders"), "sent_date=2017-03-03"
    ).is_dir()
    unknown = """
        SELECT DISTINCT * FROM order_feed
        WHERE coalesce(message_kind, '') NOT IN ('new', 'fix', 'void')"""
    assert_same_rows(
        spark.read.parquet(workspace.folder("quarantine", "landed_orders")),
        run_duckdb(awkward_dir, unknown),
    )


def test_a_plain_session_keeps_state_in_rocksdb_and_runs_no_python(
    spark, awkward_dir, inbox
):
    session = spark.newSession()
    pq.write_table(
        split_table_in_half(awkward_dir, "order_feed")[0], inbox / "1.parquet"
    )
    stream = read_stream(session, str(inbox), FEED_COLUMNS, 1)
    job = checkout.track_failure_rates(stream, Workspace.open(session))
    job.finish()
    (query,) = job.queries
    assert "rocksdb" in query.lastProgress.json
    assert not re.search("Arrow|Python|Pandas", query._jsq.explainInternal(False))


def test_replaying_a_table_again_counts_nothing_twice(spark, awkward_dir, workspace):
    for _ in range(2):
        quality = streams.stream_model_quality(spark, awkward_dir, workspace.root)
    assert_same_rows(quality, run_duckdb(awkward_dir, streams_sql.MODEL_QUALITY))


def test_a_batch_of_one_customer_opens_one_label_file(
    spark, sample_dir, workspace, inbox, monkeypatch
):
    opened, judge = [], models._judge

    def count_and_judge(calls, labels):
        opened.append(
            sum("model_quality_labels" in path for path in labels.inputFiles())
        )
        return judge(calls, labels)

    monkeypatch.setattr(live_tables, "ROWS_PER_FILE", 50)
    monkeypatch.setattr(models, "_judge", count_and_judge)
    pq.write_table(
        split_table_in_half(sample_dir, "past_predictions")[0].drop_null()[:1],
        inbox / "1.parquet",
    )
    stream = read_stream(spark, str(inbox), SCHEMAS["past_predictions"], 1)
    quality = models.track_model_quality(
        stream, label_rows(spark, sample_dir), workspace
    ).finish()
    all_files, for_the_batch = opened
    assert all_files > 10 and for_the_batch == 1 and quality.first().calls == 1


def test_correcting_a_huge_amount_leaves_no_trace_in_the_totals(
    spark, workspace, inbox
):
    amounts = [0.07, 123456789012345.6, 9.99, 2_500_000.25]
    log = [
        order(seq, "a", "2017-01-05", amount_paid=paid)
        for seq, paid in enumerate(amounts)
    ]
    fix = message(1, 0, "fix", order(1, "a", "2017-01-05", amount_paid=12.34))
    pq.write_table(make_arrow_table("order_feed", [fix]), inbox / "1.parquet")
    stream = read_stream(spark, str(inbox), FEED_COLUMNS, 1)
    job = customers.track_monthly_activity(
        make_dataframe(spark, "food_orders", log), stream, workspace
    )
    assert [row.amount_paid for row in job.finish().collect()] == [2_500_022.65]


def test_the_command_line_gives_a_job_the_inputs_that_it_needs(
    awkward_dir, workspace, inbox
):
    for number, half in enumerate(split_table_in_half(awkward_dir, "order_feed")):
        pq.write_table(half, inbox / f"{number}.parquet")
    command = f"stream returned_customers --inbox {inbox} --workspace {workspace.root}".split()
    with pytest.raises(SystemExit, match="needs --orders"):
        cli.main(command)
    cli.main([*command, "--orders", get_table_path(awkward_dir, "food_orders")])
    stored = workspace.keyed_table("returned_customers", ["customer_id"]).read()
    assert_same_rows(stored, run_duckdb(awkward_dir, streams_sql.RETURNED_CUSTOMERS))


def test_a_late_message_joins_two_sessions_of_a_running_job(spark, workspace, inbox):
    job = checkout.track_retry_sessions(
        read_stream(spark, str(inbox), FEED_COLUMNS, 1),
        workspace,
        interval="100 milliseconds",
    )

    def deliver(*attempts):
        rows = [
            message(minute, minute, "new", order(minute, "a", None, is_failed=failed))
            for minute, failed in attempts
        ]
        pq.write_table(make_arrow_table("order_feed", rows), inbox / "_arriving")
        (inbox / "_arriving").rename(inbox / f"{attempts[0][0]}.parquet")
        job.queries[0].processAllAvailable()
        return [
            tuple(row)
            for row in job.read()
            .orderBy("first_sent_at")
            .select("attempts", "failures", "recovered")
            .collect()
        ]

    try:
        assert deliver((0, 1), (60, 1), (61, 0), (92, 1)) == [
            (1, 1, False),
            (2, 1, True),
            (1, 1, False),
        ]
        assert deliver((30, 0)) == [(4, 2, True), (1, 1, False)]
        stored = workspace.keyed_table(
            "checkout_sessions", ["customer_id", "first_sent_at"]
        )
        assert [row.attempts for row in stored.upserts(after=1).collect()] == [4]
    finally:
        job.stop()
