"""End-to-end application tests: bounded runs, restarts, console output and broker I/O."""

import json
import re
import subprocess
import sys
import time
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests import plain, samples
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.failures import failing_write
from tests.samples import CARD, MASKED_CARD, NOON, make_message, make_payload
from tillflow import cli
from tillflow.operators.encoding import CONSOLE_LABELS, ENTRY_HEADER
from tillflow.operators.outputs import OUTPUTS
from tillflow.sinks.console import print_outputs
from tillflow.sinks.tables import read_current_rows
from tillflow.sinks.upkeep import (
    maintain_outputs,
    build_retention_report,
    get_maintenance_log,
)
from tillflow.sources.broker import Broker
from tillflow.sources.tables import stream_messages
from tillflow.specs import get_job_statements
from tillflow.streaming import topics
from tillflow.streaming.application import (
    Application,
    read_deliveries,
    audit_deliveries,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the application on the message files in ``tmp_path``."""

    def run_once(**options):
        messages_df = stream_messages(spark, str(tmp_path))
        options = {"run_seconds": None, "also": [], **options}
        return Application(spark, str(tmp_path), **options).run(messages_df)

    return run_once


def test_restart_completes_partial_batch_and_skips_committed_batches(
    spark, tmp_path, run
):
    messages = samples.edge_case_messages()
    samples.add_file(tmp_path, "txn_messages", messages[:200])
    run()
    samples.add_file(tmp_path, "txn_messages", messages[200:300])
    with failing_write("/(rewards|security)/"):
        run()
    folders = Application(spark, str(tmp_path)).folders
    assert folders.read("rewards").count() < folders.read("patterns").count()

    samples.add_file(tmp_path, "txn_messages", messages[300:])
    batch_sizes = []
    for _ in range(2):
        run(also=[lambda batch_df, load: batch_sizes.append(batch_df.count())])
    assert batch_sizes == [100, len(messages) - 300]
    statement = get_job_statements()["transaction_fanout_stream"]
    assert_matches_sql(read_deliveries(folders), statement, tmp_path)
    assert audit_deliveries(folders).where("row_count != message_count").isEmpty()


def test_bounded_run_commits_in_flight_batch_before_stopping(spark, tmp_path, run):
    samples.add_file(
        tmp_path, "txn_messages", [make_message(0, make_payload(employeeId="50"))]
    )
    loads = []

    def sleep_past_deadline(batch_df, load):
        loads.append(load)
        time.sleep(5)

    run(outputs=["rewards"], run_seconds=5, also=[sleep_past_deadline, print_outputs])
    assert len(loads) == 1 and not spark.streams.active
    assert (
        run(outputs=["rewards"], also=[sleep_past_deadline]).read("rewards").count()
        == 1
    )
    assert len(loads) == 1


def test_each_application_id_reads_from_earliest_offset(tmp_path, run):
    samples.add_file(tmp_path, "txn_messages", [make_message(0, make_payload())])
    for app_id in ("first", "second"):
        assert (
            run(outputs=["rewards"], application_id=app_id).read("rewards").count() == 1
        )


def test_fail_fast_blocks_entire_batch_until_disabled(spark, tmp_path, run):
    rows = [
        make_message(0, make_payload()),
        make_message(9, make_payload(employeeId=None), msg_partition=2),
    ]
    samples.add_file(tmp_path, "txn_messages", rows)
    with pytest.raises(
        StreamingQueryException, match="null_employee in partition 2 at offset 9"
    ):
        run(fail_fast=True)
    assert read_deliveries(Application(spark, str(tmp_path)).folders).isEmpty()
    assert run().read("rewards").count() == 2


def test_cli_prints_each_record_and_security_notice_once(tmp_path):
    payloads = [make_payload(employeeId="50"), make_payload(department="ELECTRONICS")]
    rows = [make_message(n, payloads[n % 2], msg_key=b"%d" % n) for n in range(2000)]
    for file_index in range(2):
        samples.add_file(tmp_path, "txn_messages", rows[file_index::2])
    dir_args = ["--data-dir", str(tmp_path), "--output-dir", str(tmp_path)]
    command = [
        sys.executable,
        "-m",
        "tillflow",
        "application",
        *dir_args,
        "--until-done",
    ]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-2000:]

    log = result.stderr.decode()
    expected = Counter(
        (CONSOLE_LABELS[topic], str(key))
        for message in rows
        for topic, (key, _) in plain.topic_records(message).items()
    )
    assert Counter(re.findall(r"\[(\w+)\]: (\d+), \w+\{[^{}]*\}\n", log)) == expected
    assert (
        log.count(f"{ENTRY_HEADER}\nThu Mar 07 12:00:00 UTC 2024\n50\nHouse Blend\n")
        == 1000
    )


@pytest.mark.parametrize(
    ("job", "partly_blocked"),
    [
        (topics.patterns_topic_stream, []),
        (topics.rewards_topic_stream, []),
        (topics.purchases_topic_stream, [(5, "null_purchase_date")]),
        (topics.department_topics_stream, [(3, "null_department")]),
        (
            topics.security_table_stream,
            [(4, "null_employee"), (6, "null_purchase_date")],
        ),
    ],
)
def test_job_quarantines_only_messages_invalid_for_its_output(
    spark, tmp_path, job, partly_blocked
):
    payloads = [None, b"{cut", make_payload(creditCardNumber=None)]
    payloads += [
        make_payload(department=None),
        make_payload(employeeId=None),
        make_payload(purchaseDate=None),
    ]
    payloads += [
        make_payload(purchaseDate=None, price=5, employeeId="50"),
        make_payload(),
    ]
    samples.add_file(
        tmp_path, "txn_messages", [make_message(*pair) for pair in enumerate(payloads)]
    )
    job(spark, str(tmp_path), f"{tmp_path}/out")

    (quarantine_dir,) = tmp_path.glob("out/*/quarantine")
    rejections = [
        *enumerate(["null_value", "malformed_json", "null_credit_card"]),
        *partly_blocked,
    ]
    assert_rows(
        read_current_rows(spark, str(quarantine_dir)),
        [(0, n, NOON, b"k", payloads[n], [reason], n < 3) for n, reason in rejections],
    )


def test_strict_mode_quarantines_original_bytes(tmp_path, run):
    invalid_payload = make_payload(till=1, storeId=[1], creditCardNumber=None)
    rows = [
        make_message(0, invalid_payload, msg_key=b"\xff"),
        make_message(1, make_payload()),
    ]
    samples.add_file(tmp_path, "txn_messages", rows)
    folders = run(strict=True, outputs=["rewards"])
    reasons = ["nested_value", "unknown_field"]
    assert_rows(
        folders.quarantine.read(),
        [(0, 0, NOON, b"\xff", invalid_payload, reasons, True)],
    )
    assert_rows(folders.read("rewards").select("msg_offset"), [(1,)])


def test_maintenance_tolerates_write_failure_and_batch_replay(spark, tmp_path, run):
    arrivals = [NOON, samples.noon_plus(microseconds=-1)]
    for batch_id in range(2):
        rows = [
            make_message(
                batch_id, make_payload(), msg_partition=n, arrived_at=arrivals[n]
            )
            for n in (0, 1)
        ]
        samples.add_file(tmp_path, "txn_messages", rows)
        folders = run(outputs=["patterns", "rewards"])
    with failing_write("/rewards/"):
        maintain_outputs(folders, NOON)
    assert [folders.read(name).count() for name in ("patterns", "rewards")] == [2, 4]

    cli.main(["upkeep", "--output-dir", str(tmp_path), "--cutoff", "2024-03-07T12:00"])
    (tmp_path / "tillflow/progress/commits/1").unlink()
    (tmp_path / "tillflow/progress/commits/.1.crc").unlink()
    run(outputs=["patterns", "rewards"])

    partition_stats = [(0, 2, 0, NOON, NOON), (1, 0, 2, None, None)]
    expected = [
        (name, *row) for name in ("patterns", "rewards") for row in partition_stats
    ]
    assert_rows(build_retention_report(folders), expected)
    log_df = get_maintenance_log(folders).read().where("output_name = 'rewards'")
    assert_rows(log_df, [("rewards", NOON, 4, 2, 2, 1)])


def test_cards_are_masked_in_every_output_and_on_the_console(spark, tmp_path, printed):
    payloads = [make_payload(employeeId="50"), make_payload(department="ELECTRONICS")]
    samples.add_file(
        tmp_path, "txn_messages", [make_message(*pair) for pair in enumerate(payloads)]
    )
    topics.transaction_fanout_stream(spark, str(tmp_path), str(tmp_path))

    output = "".join(printed())
    for label in (
        "purchasePatterns",
        "rewardAccumulator",
        "purchases",
        "Coffe",
        "Electronics",
    ):
        assert f"[{label}]: " in output
    assert MASKED_CARD in output and ENTRY_HEADER in output and CARD not in output
    folders = Application(spark, str(tmp_path)).folders
    for name in OUTPUTS:
        stored_rows = collect_rows(folders.table(name).read())
        assert stored_rows and CARD not in str(stored_rows)


def test_every_topic_record_is_logged_and_printed(spark, awkward_dir, printed):
    record_types = {"patterns": "PurchasePattern", "rewards": "RewardAccumulator"}
    unquoted_fields = {
        "quantity",
        "price",
        "purchaseDate",
        "date",
        "amount",
        "purchaseTotal",
    }
    unquoted_fields |= {"totalRewardPoints", "currentRewardPoints"}
    expected = []
    for message in samples.edge_case_messages():
        for topic, (key, record) in plain.topic_records(message).items():
            formatted = {
                name: plain.format_console_value(value)
                for name, value in record.items()
            }
            fields = [
                f"{k}={v}" if k in unquoted_fields else f"{k}='{v}'"
                for k, v in formatted.items()
            ]
            fields += ["daysFromLastPurchase=0"] * (topic == "rewards")
            body = record_types.get(topic, "Purchase") + "{" + ", ".join(fields) + "}"
            label = CONSOLE_LABELS[topic]
            line = f"[{label}]: {plain.format_console_value(key)}, {body}"
            expected.append(
                (message["msg_partition"], message["msg_offset"], label, line)
            )
    assert_rows(topics.console_feed_stream(spark, awkward_dir), expected)
    writes = printed()
    output = "".join(writes)
    line_counts = Counter(row[-1] for row in expected)
    assert len(writes) == 2 and all(
        output.count(f"{line}\n") == n for line, n in line_counts.items()
    )


def fake_kafka_connector(records):
    """Return a fake Kafka data source that streams ``records`` and writes to a directory."""

    class Consumer(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(records[start["next"] :]), {"next": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(records[start["next"] : end["next"]])

    class Producer(DataSourceWriter):
        def __init__(self, folder):
            self.folder = folder

        def write(self, rows):
            for row in rows:
                headers = {name: value.decode() for name, value in row.headers}
                message = [row.topic, row.key.hex(), json.loads(row.value), headers]
                Path(self.folder, f"{uuid.uuid4()}.sent").write_text(
                    json.dumps(message)
                )
            return WriterCommitMessage()

    class FolderConnector(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            assert self.options["subscribe"] == "transactions"
            assert self.options["startingOffsets"] == "earliest"
            return Consumer()

        def writer(self, schema, overwrite):
            return Producer(self.options["kafka.bootstrap.servers"])

    return FolderConnector


def test_broker_run_consumes_produces_and_resumes_from_checkpoint(spark, tmp_path):
    records = [
        (b"k", make_payload(employeeId="50"), 3, 70, NOON),
        (None, None, 3, 71, NOON),
    ]
    spark.dataSource.register(fake_kafka_connector(records))
    broker = Broker(str(tmp_path), connector="FolderConnector")
    for _ in range(2):
        folders = Application(
            spark, str(tmp_path), run_seconds=None, also=[]
        ).run_on_broker(broker)

    produced = sorted(json.loads(file.read_text()) for file in tmp_path.glob("*.sent"))
    timestamp_key = f"{samples.NOON_MILLIS:016x}"
    expected_keys = [
        ("coffee", "6b"),
        ("patterns", "6b"),
        ("purchases", timestamp_key),
        ("rewards", "6b"),
    ]
    assert [(topic, key) for topic, key, _, _ in produced] == expected_keys
    _, _, coffee_record, headers = produced[0]
    assert coffee_record["creditCardNumber"] == MASKED_CARD
    assert headers == {"msg_partition": "3", "msg_offset": "70"}
    assert_rows(folders.read("security"), [(3, 70, NOON, "50", "House Blend")])
    assert_rows(
        folders.quarantine.read().select("msg_offset", "reasons"),
        [(71, ["null_value"])],
    )
