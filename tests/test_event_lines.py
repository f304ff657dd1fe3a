"""Blank, bad and valid received lines, decoded field by field."""

from __future__ import annotations

import pytest

from ledgerflow.functions import events as ev
from ledgerflow.plans import events as evq
from tests.tables import raw_line, write_table

# Lines made up for the test: (text, status, event_id, event_us, amount, type)
LINES = [
    ('{"event_id":1,"timestamp":1704067200.123456,"amount":5.5,"type":"view"}', "valid", 1, 1704067200123456, 5.5, "view"),
    ("", "blank", None, None, None, None),
    ("   ", "blank", None, None, None, None),
    ("\t", "blank", None, None, None, None),
    ("\r", "blank", None, None, None, None),
    ("　 \x1c", "blank", None, None, None, None),
    ("{bad", "not_json", None, None, None, None),
    ('{"event_id": 80784, ', "not_json", None, None, None, None),
    ("[1]", "not_object", None, None, None, None),
    ("null", "not_object", None, None, None, None),
    ("42", "not_object", None, None, None, None),
    ('"ping"', "not_object", None, None, None, None),
    ('{"event_id":2}', "bad_timestamp", None, None, None, None),
    ('{"event_id": 3, "timestamp": "1.5", "type": "view"}', "bad_timestamp", None, None, None, None),
    ('{"timestamp": 1.5, "amount": 2}', "missing_type", None, None, None, None),
    ('{"timestamp":1.5,"type":"purchase"}', "bad_amount", None, None, None, None),
    ('{"timestamp":1.5,"type":"purchase","amount":null}', "bad_amount", None, None, None, None),
    ('{"timestamp":1.5,"type":"purchase","amount":"12.5"}', "bad_amount", None, None, None, None),
    ('{"timestamp":1.5,"type":"view"}', "valid", None, 1500000, None, "view"),
    ('{"event_id":3,"timestamp":1.5,"amount":"x","type":"view"}', "valid", 3, 1500000, None, "view"),
    ('{"timestamp": 2, "type": null}', "valid", None, 2000000, None, None),
    ('{"type": "Purchase", "amount": 7, "timestamp": 3}', "valid", None, 3000000, 7.0, "Purchase"),
    (' {"timestamp":4,"type":"рurchase","event_id":5.0,"note":{"k":1}} ', "valid", None, 4000000, None, "рurchase"),
    ('{"event_id": 12, "timestamp": 1e9, "amount": 10, "type": "purchase"}', "valid", 12, 1000000000000000, 10.0, "purchase"),
]


@pytest.fixture(scope="module")
def lines_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lines"))
    write_table(spark, folder, "event_lines", [raw_line(i, 1, i, text) for i, (text, *_) in enumerate(LINES)])
    return folder


def test_each_line_decodes_as_expected(spark, lines_dir):
    from ledgerflow.sources import read_event_lines

    decoded = {r["line_no"]: r for r in ev.with_decoded_event(read_event_lines(spark, lines_dir)).collect()}
    for i, (text, status, event_id, event_us, amount, type_) in enumerate(LINES):
        row = decoded[i]
        assert row["line_status"] == status, (text, row["line_status"])
        if status == "valid":
            assert (row["event_id"], row["event_us"], row["amount"], row["type"]) == (event_id, event_us, amount, type_), text


def test_quarantine_and_quality_counts(spark, lines_dir):
    bad = evq.quarantined_lines(spark, lines_dir).collect()
    expected_bad = [s for _, s, *_ in LINES if s not in ("valid", "blank")]
    assert sorted(r["reason"] for r in bad) == sorted(expected_bad)
    (quality,) = evq.line_quality_summary(spark, lines_dir).collect()
    assert quality["total_lines"] == len(LINES)
    assert quality["blank_lines"] == sum(s == "blank" for _, s, *_ in LINES)
    assert quality["valid_events"] == sum(s == "valid" for _, s, *_ in LINES)
    assert quality["bad_lines"] == len(expected_bad)
    assert quality["purchases"] == 1


def test_ndjson_export_round_trips(spark, lines_dir):
    from pyspark.sql import functions as F

    published = evq.ndjson_event_export(spark, lines_dir)
    assert published.where(F.col("line").contains("\n")).count() == 0
    back = ev.valid_events(published.withColumn("arrival_ts", F.current_timestamp()))
    original = evq.json_decode_events(spark, lines_dir)
    cols = ["line_no", "event_id", "event_us", "amount", "type"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == sorted(
        map(tuple, original.select(*cols).collect()), key=str)


def test_published_text_files_read_back_as_a_stream(spark, lines_dir, scratch):
    from pyspark.sql import functions as F

    from ledgerflow.streaming.sources import landed_text_lines

    events = ev.valid_events(spark.read.schema("line_no bigint, run_id bigint, arrival_ts timestamp, line string")
                             .parquet(f"{lines_dir}/event_lines.parquet"))
    published = events.select("line_no", "run_id", ev.event_json(F.col("event_id"), F.col("event_us"),
                                                                  F.col("amount"), F.col("type")).alias("line"))
    evq.export_ndjson(published, f"{scratch}/index", f"{scratch}/lines")
    stream = landed_text_lines(spark, f"{scratch}/lines").withColumn("arrival_ts", F.current_timestamp())
    decoded = ev.valid_events(stream).select("event_id", "event_us", "amount", "type")
    query = (decoded.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck")
             .trigger(availableNow=True).start(f"{scratch}/back"))
    query.awaitTermination()
    back = spark.read.parquet(f"{scratch}/back")
    want = events.select("event_id", "event_us", "amount", "type")
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_decoded_stream_publishes_ndjson_files(spark, lines_dir, scratch):
    from ledgerflow.streaming.jobs import publish_ndjson_stream
    from ledgerflow.streaming.sources import landed_lines, landed_text_lines, table_location

    folder, glob = table_location(spark, lines_dir, "event_lines")
    events = ev.valid_events(landed_lines(spark, folder, glob))
    publish_ndjson_stream(events, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    back = (ev.valid_events(spark.read.text(f"{scratch}/out").withColumnRenamed("value", "line"))
            .select("event_id", "event_us", "amount", "type"))
    want = evq.json_decode_events(spark, lines_dir).select("event_id", "event_us", "amount", "type")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert landed_text_lines(spark, f"{scratch}/out").isStreaming


def test_decoding_without_json_partial_results(spark, lines_dir):
    from ledgerflow.sources import read_event_lines

    spark.conf.set("spark.sql.json.enablePartialResults", "false")
    try:
        decoded = {r["line_no"]: r for r in ev.with_decoded_event(read_event_lines(spark, lines_dir)).collect()}
    finally:
        spark.conf.unset("spark.sql.json.enablePartialResults")
    for i, (text, status, *_rest) in enumerate(LINES):
        assert decoded[i]["line_status"] == status, text


def test_a_line_is_one_json_object_and_nothing_else(spark):
    """Malformed lines made up for this test, with the reason each must get."""
    good = '{"event_id": 10000, "timestamp": 1.5, "amount": 5.0, "type": "view"}'
    expected = {
        good: "valid", f" {good}\t": "valid", f"{good} {good}": "not_json", f'{good}{{"x":1}}': "not_json", f"{good} junk}}": "not_json",
        "{'timestamp': 1.5, 'type': 'view'}": "not_json", "[1] [2]": "not_json", "[1]": "not_object", "null": "not_object",
        '{"timestamp": 1.5, "type": "a\tb"}': "not_json", f'{good},"x":{good}': "not_json", f'{good},"end":2': "not_json",
    }
    lines = spark.createDataFrame([(text,) for text in expected], "line string")
    found = {r.line: r.line_status for r in ev.with_decoded_event(lines).collect()}
    assert found == expected
