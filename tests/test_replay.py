"""Tests that stored purchases round-trip through the replay topic."""

from collections import defaultdict

import pytest

from tests import plain, samples
from tests.comparison import collect_rows
from tillflow import filesystem
from tillflow.plans.replay import produce_messages, purchase_replay_producer
from tillflow.schemas import PURCHASE
from tillflow.session import using
from tillflow.sources.tables import BATCH_BYTES_SETTING, stream_messages
from tillflow.streaming.application import Application


def purchase_repr(purchase):
    date_millis = purchase["purchase_date"] and plain.epoch_millis(
        purchase["purchase_date"]
    )
    return repr(
        [
            {**purchase, "purchase_date": date_millis}[column]
            for column in PURCHASE.columns
        ]
    )


def test_interrupted_replay_resumes_without_gaps_or_duplicates(
    spark, tmp_path, awkward_dir
):
    original_publish = filesystem.publish
    published = []

    def fail_after_three_publishes(*args):
        if len(published) == 3:
            raise RuntimeError("staged failure")
        published.append(original_publish(*args))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="staged"
    ):
        patch.setattr(filesystem, "publish", fail_after_three_publishes)
        purchase_replay_producer(spark, awkward_dir, str(tmp_path))
    purchase_replay_producer(spark, awkward_dir, str(tmp_path))
    produced = collect_rows(purchase_replay_producer(spark, awkward_dir, str(tmp_path)))

    records = {row["record_id"]: row for row in samples.edge_case_purchases()}
    assert sorted(row[0] for row in produced) == sorted(records)
    messages_by_partition = defaultdict(list)
    partition_by_key = {}
    for record_id, partition, offset, arrived_at, key, value in produced:
        record = records[record_id]
        assert (arrived_at, key) == (
            record["arrived_at"],
            record["msg_key"],
        ) and 0 <= partition < 12
        assert key is None or partition_by_key.setdefault(key, partition) == partition
        assert purchase_repr(plain.decode(value.encode())) == purchase_repr(record)
        messages_by_partition[partition].append((arrived_at, record_id, offset))
    for messages in messages_by_partition.values():
        assert [offset for _, _, offset in sorted(messages)] == list(
            range(len(messages))
        )


def test_application_consumes_replay_batches_in_arrival_order(spark, tmp_path):
    rows = [
        samples.make_purchase(n, arrived_at=samples.noon_plus(hours=-n))
        for n in range(9)
    ]
    produce_messages(
        samples.create_dataframe(spark, "purchase_records", rows),
        str(tmp_path),
        instalments=3,
    )
    batch_offsets = []

    def record_offsets(batch, load_name):
        batch_offsets.append(
            sorted(offset for (offset,) in collect_rows(batch.select("msg_offset")))
        )

    with using(spark, {BATCH_BYTES_SETTING: "1"}):
        application = Application(spark, str(tmp_path), run_seconds=None, also=[])
        application.run_into(stream_messages(spark, str(tmp_path)), [record_offsets])
    assert batch_offsets == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]
