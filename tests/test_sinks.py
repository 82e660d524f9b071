import json
import os
import time
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSourceArrowWriter, DataSourceStreamArrowWriter

from landfall.plans.raw import raw_table
from landfall.sinks.files import read_by_week, write_by_week
from landfall.sinks.keyed_store import batches_by_bytes, send_changes
from landfall.sinks.publish import messages_of, publish, records_as_messages, rows_as_messages
from landfall.sinks.text import read_lines, write_json_lines
from landfall.sinks.topic_source import TopicDataSource
from landfall.schemas import RAW_TABLE


class FolderClient:
    """Records every batch it is handed as one JSON file in a folder."""

    def __init__(self, folder):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def _write(self, rows):
        name = f"{time.monotonic_ns():020d}-{uuid.uuid4().hex}.json"
        with open(os.path.join(self.folder, name), "w") as f:
            json.dump(rows, f)

    def publish(self, topic, messages):
        self._write([{"payload": p.decode("utf-8", "replace"), "attributes": a} for p, a in messages])

    def apply(self, changes):
        self._write([c.decode() for c in changes])


def _batches(folder):
    out = []
    for f in sorted(os.listdir(folder)):
        with open(os.path.join(folder, f)) as fh:
            out.append(json.load(fh))
    return out


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_json_lines_round_trip(spark, data_dir, scratch, compression):
    raw = raw_table(spark, os.path.join(data_dir, "odd"))
    out = f"{scratch}/out"
    write_json_lines(raw, out, compression)
    if compression:
        assert all(f.endswith(".gz") for f in os.listdir(out) if f.startswith("part-"))
    lines = read_lines(spark, out)
    assert lines.where((F.col("line") == "") | F.col("line").isNull()).count() == 0
    back = lines.select(F.from_json("line", RAW_TABLE, {"timeZone": "UTC"}).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    with pytest.raises(Exception):
        write_json_lines(raw, out, compression)


def test_publish_in_batches_with_stable_ids(spark, data_dir, scratch):
    raw = raw_table(spark, os.path.join(data_dir, "odd"))
    msgs = rows_as_messages(raw)
    publish(msgs, "t", lambda: FolderClient(f"{scratch}/a"))
    publish(msgs, "t", lambda: FolderClient(f"{scratch}/b"))
    batches = _batches(f"{scratch}/a")
    assert all(1 <= len(b) <= 10 for b in batches)
    sent = [m for b in batches for m in b]
    assert len(sent) == raw.count()
    ids_a = sorted(m["attributes"]["message_key"] for m in sent)
    ids_b = sorted(m["attributes"]["message_key"] for b in _batches(f"{scratch}/b") for m in b)
    assert ids_a == ids_b
    keys = {(r.run_id, r.id) for r in raw.collect()}
    assert len(set(ids_a)) == len(keys)


def test_messages_come_from_whole_arrow_columns():
    attributes = [[("n", "0")], None, [], [("a", "\u00fc"), ("b", None)], [("a", "4")]]
    table = pa.table({"payload": pa.array([b"0", b"1", b"", b"\xff\x00", b"4"], pa.binary()),
                      "attributes": pa.array(attributes, pa.map_(pa.string(), pa.string()))})
    want = [(b"0", {"n": "0"}), (b"1", {}), (b"", {}), (b"\xff\x00", {"a": "\u00fc", "b": None}), (b"4", {"a": "4"})]
    assert list(messages_of(table.to_batches())) == want
    assert list(messages_of([b.slice(1, 3) for b in table.to_batches()])) == want[1:4]
    source = TopicDataSource({"topic": "t", "client": ""})
    assert isinstance(source.writer(None, False), DataSourceArrowWriter)
    assert isinstance(source.streamWriter(None, False), DataSourceStreamArrowWriter)


def test_bridge_attributes(spark):
    # Made-up broker records for the test.
    rows = [(b"k", b"v", "t", 0, 5, None, 0, [("h", b"1"), ("h", b"2"), ("message_key", b"x")]),
            (None, None, "t", 0, 6, None, 0, None),
            (None, b"w", "t", 1, 6, None, 0, None)]
    from landfall.schemas import BROKER_RECORD
    out = records_as_messages(spark.createDataFrame(rows, BROKER_RECORD)).collect()
    assert len(out) == 2
    first = [r for r in out if r.payload == b"v"][0]
    assert first.attributes == {"h": "2", "message_key": "t/0/5"}


def test_attributes_of_unusual_headers(spark):
    # Made-up headers for the test: NULL and repeated keys, NULL values, bytes that are not UTF-8.
    cases = [([("a", b"1"), ("b", "\u00fc".encode())], {"a": "1", "b": "\u00fc"}),
             ([("a", None), ("b", b"")], {"a": None, "b": ""}),
             ([(None, b"1"), ("b", b"2")], {"b": "2"}),
             ([("a", b"1"), ("b", b"2"), ("a", None)], {"b": "2", "a": None}),
             ([("a", b"\xc3"), ("b", b"\xbc")], {"a": "\ufffd", "b": "\ufffd"}),
             ([("message_key", b"x"), ("a", b"1")], {"a": "1"}),
             ([], {}), (None, {})]
    from landfall.schemas import BROKER_RECORD
    rows = [(None, b"v", "t", 0, i, None, 0, headers) for i, (headers, _) in enumerate(cases)]
    out = records_as_messages(spark.createDataFrame(rows, BROKER_RECORD)).select(F.map_entries("attributes")).collect()
    got = {r[0][-1].value: [tuple(entry) for entry in r[0]] for r in out}
    assert got == {f"t/0/{i}": [*want.items(), ("message_key", f"t/0/{i}")] for i, (_, want) in enumerate(cases)}


def test_byte_batches():
    items = [b"x" * 4000, b"y" * 4000, b"z" * 4000, b"w" * 20000, b"v"]
    batches = list(batches_by_bytes(iter(items), 10240))
    assert [len(b) for b in batches] == [2, 1, 1, 1]
    assert sum(batches, []) == items


def test_send_changes_keeps_key_order(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    changes = spark.read.parquet(f"{folder}/ledger_mutations.parquet").dropDuplicates(["_seq"])
    send_changes(changes, lambda: FolderClient(f"{scratch}/s"))
    batches = _batches(f"{scratch}/s")
    assert all(sum(len(c.encode()) for c in b) <= 10240 for b in batches)
    sent = [json.loads(c) for b in batches for c in b]
    assert len(sent) == changes.count()
    last = {}
    for b in batches:
        for c in map(json.loads, b):
            assert c["_seq"] > last.get(c.get("id"), -1)
            last[c.get("id")] = c["_seq"]


def test_write_by_week(spark, data_dir, scratch):
    raw = raw_table(spark, os.path.join(data_dir, "odd"))
    write_by_week(raw, f"{scratch}/w")
    back = read_by_week(spark, f"{scratch}/w", RAW_TABLE)
    assert back.count() == raw.count()
    weeks = [d for d in os.listdir(f"{scratch}/w") if d.startswith("week_start=")]
    one = weeks[0].split("=", 1)[1]
    if one != "__HIVE_DEFAULT_PARTITION__":
        sub = back.where(F.col("week_start") == one)
        assert sub.inputFiles() and all(f"week_start={one}/" in f for f in sub.inputFiles())
        assert sub.where(F.dayofweek("week_start") != 2).count() == 0


def test_topic_data_source_batch_and_stream(spark, data_dir, scratch):
    from landfall.sinks.topic_source import FORMAT, encode_client_factory, register_topic_sink
    from landfall.schemas import BROKER_RECORD

    register_topic_sink(spark)
    folder = os.path.join(data_dir, "odd")
    raw = raw_table(spark, folder)
    out = f"{scratch}/ds"
    (rows_as_messages(raw).write.format(FORMAT).option("topic", "t")
        .option("client", encode_client_factory(lambda: FolderClient(out))).mode("append").save())
    batches = _batches(out)
    assert sum(len(b) for b in batches) == raw.count() and all(len(b) <= 10 for b in batches)

    src, out2 = f"{scratch}/src", f"{scratch}/ds2"
    spark.read.parquet(f"{folder}/broker_records.parquet").write.parquet(src)
    stream = spark.readStream.schema(BROKER_RECORD).parquet(src)
    q = (records_as_messages(stream).writeStream.format(FORMAT).option("topic", "t")
         .option("client", encode_client_factory(lambda: FolderClient(out2)))
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    sent = [m for b in _batches(out2) for m in b]
    assert len(sent) == spark.read.parquet(src).where("value is not null").count()
