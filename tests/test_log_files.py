"""Tests for loading, auditing, ingesting and archiving log files. Corrupt files are synthetic."""

import bz2
import gzip
import io
import random
import tarfile
from collections import Counter
from functools import partial

import pytest

from rehearsal.functions.delimited import parse_fields
from rehearsal.plans import logs, streams
from rehearsal.schemas import LOG_FIELDS
from rehearsal.sources import log_files, shipped_files
from rehearsal.sources.folders import Folder, get_shared_root
from rehearsal.streaming.batches import catch_up
from rehearsal.streaming.ingest import ingest, read_delivery_stream
from tests import brute_force
from tests.support import (
    with_read_counter,
    collect_dicts,
    evaluate_column_function,
    make_df,
    record,
    stored,
    collect_sorted_tuples,
)


def make_csv_line(*fields, width=30):
    return (",".join([*fields, *[""] * (width - len(fields))]) + "\n").encode()


def archive(**members):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for name, data in members.items():
            member = tarfile.TarInfo(f"logs/{name.replace('_', '.')}")
            member.size = len(data)
            tar.addfile(member, io.BytesIO(data))
    return bz2.compress(buffer.getvalue())


VALID_CSV = (
    make_csv_line('"a,""b""\r\n\\"', '""', " c ", "🚚") + b"\n" + make_csv_line("d") * 2
)
TRUNCATED_LAST_FIELD = make_csv_line("e")[:-1] + b'"never closed\n'
FILES = [
    ("a.csv.gz", gzip.compress(VALID_CSV)[:-5]),
    (
        "a.csv.gz",
        gzip.compress(VALID_CSV) + gzip.compress(make_csv_line("second stream")),
    ),
    ("a.csv.gz", gzip.compress(make_csv_line("again"))),
    (
        "b.csv",
        make_csv_line(width=29)
        + make_csv_line(width=31_000)
        + make_csv_line("f")
        + TRUNCATED_LAST_FIELD,
    ),
    ("c.csv", b""),
    ("d.csv.gz", b""),
    ("e.csv.gz", b"not gzip"),
    ("f.csv.gz", gzip.compress(b"\n\n")),
    ("../g #1%41+.csv", b"caf\xe9 " + make_csv_line("no final line feed")[:-1]),
    (
        "h.tbz2",
        archive(
            one_csv=TRUNCATED_LAST_FIELD,
            notes_txt=make_csv_line("x"),
            two_csv=VALID_CSV,
        ),
    ),
    ("i.tbz2", archive(one_csv=VALID_CSV)[:-3]),
    ("j.tbz2", bz2.compress(VALID_CSV * 20)),
    ("k.tbz2", b"not bzip2"),
    ("l.tbz2", archive()),
    ("m.zip", VALID_CSV),
]
DELIVERIES = [
    {"delivery_id": delivery_id, "file_name": name, "content": content}
    for delivery_id, (name, content) in enumerate(FILES)
]


def is_valid_record(fields):
    return fields is not None and len(fields) == 30


def first_readable(deliveries):
    """Map each file name to the ID and parsed records of its first readable delivery."""
    first_by_name = {}
    for delivery in sorted(deliveries, key=lambda delivery: delivery["delivery_id"]):
        records = brute_force.parse_delivery(delivery["file_name"], delivery["content"])
        if records is not None:
            first_by_name.setdefault(
                delivery["file_name"], (delivery["delivery_id"], records)
            )
    return first_by_name


def expected_records(deliveries):
    return [
        (delivery_id, name, member, *fields)
        for name, (delivery_id, records) in first_readable(deliveries).items()
        for member, fields in records
        if is_valid_record(fields)
    ]


@pytest.mark.parametrize("landed", [False, True], ids=["from content", "from files"])
def test_load_keeps_valid_records_and_quarantines_malformed_ones(
    spark, tmp_path, landed
):
    deliveries_df = make_df(spark, "log_deliveries", DELIVERIES)
    if landed:
        deliveries_df = shipped_files.land_deliveries(
            deliveries_df, f"{tmp_path}/landing zone"
        )
    table = log_files.LogTable(spark, f"{tmp_path}/log")
    table.load(deliveries_df)
    table.load(deliveries_df)

    assert Counter(collect_sorted_tuples(table.records())) == Counter(
        expected_records(DELIVERIES)
    )
    assert ('a,"b"\r\n\\', "", " c ", "🚚", None) in collect_sorted_tuples(
        table.records(), *LOG_FIELDS[:5]
    )
    assert collect_sorted_tuples(table.quarantine(), "source_file", "member") == [
        *[("b.csv", None)] * 3,
        ("h.tbz2", "logs/one.csv"),
    ]
    unreadable_df = (
        table.files().filter("status = 'unreadable' AND error != ''").distinct()
    )
    assert collect_sorted_tuples(unreadable_df, "delivery_id") == [
        (0,),
        (5,),
        (6,),
        (10,),
        (11,),
        (12,),
        (14,),
    ]


def test_audit_distinguishes_corrupt_files_from_empty_files(spark):
    audit_df = log_files.audit_deliveries(make_df(spark, "log_deliveries", DELIVERIES))
    unreadable = ("unreadable", None, None)
    actual = collect_sorted_tuples(
        audit_df, "delivery_id", "bytes", "status", "good_records", "bad_records"
    )
    assert [row[1] for row in actual] == [len(content) for _, content in FILES]
    assert [row[2:] for row in actual] == [
        *[
            unreadable,
            ("ok", 4, 0),
            ("repeated", 1, 0),
            ("damaged", 1, 3),
            ("empty", 0, 0),
        ],
        *[unreadable, unreadable, ("empty", 0, 0), ("ok", 1, 0), ("damaged", 3, 1)],
        *[unreadable, unreadable, unreadable, ("empty", 0, 0), unreadable],
    ]


@pytest.mark.parametrize("block_bytes", [1, 7, 1000])
def test_blocks_split_only_on_record_boundaries(spark, block_bytes):
    texts = brute_force.random_texts(
        ['"', '""', ",", "\n", "\r", "a", "ж"], 150, longest=30
    )
    deliveries = [(n, "f.csv", None, text.encode()) for n, text in enumerate(texts)]
    blocks_df = shipped_files.unpack(
        make_df(spark, "log_deliveries", deliveries), block_bytes
    )
    records_df = shipped_files.split_raw_records(blocks_df).filter(
        "raw_record IS NOT NULL"
    )
    actual = collect_sorted_tuples(
        records_df, "delivery_id", "block_no", "record_in_block", "raw_record"
    )
    assert [(n, brute_force.parse_csv_records(raw)) for n, _, _, raw in actual] == [
        (n, [fields])
        for n, text in enumerate(texts)
        for fields in brute_force.parse_csv_records(text)
    ]


def test_parse_fields_matches_reference_parser(spark):
    rng = random.Random(5)
    raw_values = brute_force.random_texts(
        '",\n\r\\ #a\x00\ufeff\uffff🚚', 300, longest=5
    )
    csv_fields = ['"' + text.replace('"', '""') + '"' for text in raw_values]
    csv_fields += brute_force.random_texts("\r\\ #a\x00\ufeff🚚", 300, longest=4)
    records = [
        ",".join(rng.choices(csv_fields, k=rng.choice([2, 3, 3, 4])))
        for _ in range(2000)
    ]
    parsed = evaluate_column_function(
        spark, lambda text: parse_fields(text, "abc", ","), records
    )
    for text, fields in zip(records, parsed):
        (expected,) = brute_force.parse_csv_records(text)
        assert (fields["miscounted"] is None) == (len(expected) == 3)
        assert len(expected) != 3 or [fields[name] for name in "abc"] == expected


def test_byte_order_mark_is_preserved_in_first_record_of_task(spark):
    (fields,) = evaluate_column_function(
        spark, lambda text: parse_fields(text, "ab", ","), ["\ufeffx,y"]
    )
    assert (fields["a"], fields["b"]) == ("\ufeffx", "y")


def test_long_record_causes_no_data_loss_and_unclosed_quote_is_one_bad_record(
    spark, tmp_path, monkeypatch
):
    unpack_small_blocks = partial(shipped_files.unpack, block_bytes=16, held_bytes=60)
    monkeypatch.setattr(log_files, "unpack", unpack_small_blocks)
    first_fields = ["a", "long\n" * 100, *"bcd"]
    unterminated_record = '"never closed' + "\ne" * 100
    content = (
        "".join(f'"{field}"{"," * 29}\n' for field in first_fields)
        + unterminated_record
    )
    deliveries_df = make_df(
        spark,
        "log_deliveries",
        [(1, "f.csv.gz", None, gzip.compress(content.encode()))],
    )
    assert collect_sorted_tuples(
        log_files.audit_deliveries(deliveries_df), "good_records", "bad_records"
    ) == [(5, 1)]
    table = log_files.LogTable(spark, str(tmp_path))
    table.load(deliveries_df)
    assert collect_sorted_tuples(table.records(), "event_time") == sorted(
        zip(first_fields)
    )
    chunks = [
        text
        for _, text in collect_sorted_tuples(table.quarantine(), "piece", "raw_record")
    ]
    assert "".join(chunks) == unterminated_record and max(map(len, chunks)) == 16


def test_load_reads_each_delivery_once_and_cleans_up_scratch_files(spark, tmp_path):
    deliveries_df, read_counter = with_read_counter(
        make_df(spark, "log_deliveries", DELIVERIES)
    )
    scratch_dir = Folder(spark, f"{get_shared_root(spark)}/rehearsal/scratch")
    names_before_load = scratch_dir.names()
    log_files.LogTable(spark, str(tmp_path)).load(deliveries_df)
    assert (
        read_counter.value == len(DELIVERIES)
        and scratch_dir.names() == names_before_load
    )


def test_log_jobs_match_reference_parser(spark, medium_dir):
    deliveries = stored(medium_dir, "log_deliveries")
    expected = expected_records(deliveries)
    assert Counter(
        collect_sorted_tuples(logs.log_files_load(spark, medium_dir))
    ) == Counter(
        (name, *fields) for _, name, member, *fields in expected if member is None
    )
    assert Counter(
        collect_sorted_tuples(logs.log_archives_load(spark, medium_dir))
    ) == Counter(row[1:] for row in expected if row[2] is not None)
    ingested = collect_dicts(streams.log_ingest_incremental(spark, medium_dir))
    assert {
        (row["delivery_id"], row["source_file"], row["database_name"]): row["records"]
        for row in ingested
    } == Counter((row[0], row[1], row[5]) for row in expected)
    accepted_df = logs.log_delivery_audit(spark, medium_dir).filter(
        "status IN ('ok', 'damaged', 'empty')"
    )
    assert collect_sorted_tuples(accepted_df, "delivery_id", "bad_records") == sorted(
        (delivery_id, sum(not is_valid_record(fields) for _, fields in records))
        for delivery_id, records in first_readable(deliveries).values()
    )


def test_streaming_ingest_loads_each_file_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "in box"
    (input_dir / "again").mkdir(parents=True)
    table = log_files.LogTable(spark, f"{tmp_path}/log")

    def restart_and_collect_event_times():
        catch_up(ingest(read_delivery_stream(spark, str(input_dir)), table))
        return [
            event_time
            for (event_time,) in collect_sorted_tuples(table.records(), "event_time")
        ]

    (input_dir / "day 1.csv").write_bytes(make_csv_line("one"))
    (input_dir / "day2.csv.gz").write_bytes(gzip.compress(make_csv_line("two"))[:-4])
    assert restart_and_collect_event_times() == ["one"]
    (input_dir / "again" / "day 1.csv").write_bytes(make_csv_line("one again"))
    (input_dir / "again" / "day2.csv.gz").write_bytes(
        gzip.compress(make_csv_line("two"))
    )
    assert restart_and_collect_event_times() == ["one", "two"]
    assert restart_and_collect_event_times() == ["one", "two"]
    assert collect_sorted_tuples(table.files(), "file_name", "status") == [
        ("day 1.csv", "loaded"),
        ("day 1.csv", "repeated"),
        ("day2.csv.gz", "loaded"),
        ("day2.csv.gz", "unreadable"),
    ]


def test_list_files_includes_empty_files(spark, tmp_path):
    (tmp_path / "a+b ü.csv").write_bytes(make_csv_line("one"))
    (tmp_path / "quiet.csv").write_bytes(b"")
    audit_df = log_files.audit_deliveries(
        shipped_files.list_files(spark, [str(tmp_path)])
    )
    assert collect_sorted_tuples(audit_df, "file_name", "status") == [
        ("a+b ü.csv", "ok"),
        ("quiet.csv", "empty"),
    ]


@pytest.mark.parametrize("read", [log_files.scan_log, shipped_files.list_files])
def test_missing_path_raises_error(spark, tmp_path, read):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read(spark, [f"{tmp_path}/absent.csv"])


def test_scan_reads_mixed_compression_codecs(spark, tmp_path):
    for name, compress in (
        ("a.csv", bytes),
        ("b.csv.gz", gzip.compress),
        ("c.csv.bz2", bz2.compress),
    ):
        (tmp_path / name).write_bytes(compress(make_csv_line(name, '""')))
    actual = collect_sorted_tuples(
        log_files.scan_log(spark, str(tmp_path)), "log_file", *LOG_FIELDS[:3]
    )
    assert actual == [
        (name, name, "", None) for name in ("a.csv", "b.csv.gz", "c.csv.bz2")
    ]


def test_scan_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        make_csv_line("sound") + make_csv_line("one field too many", width=31)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        log_files.scan_log(spark, str(tmp_path)).select("event_time").collect()


def test_archive_is_lossless_and_overwrites_only_affected_day_partitions(
    spark, tmp_path
):
    values = [
        None,
        *brute_force.random_texts('",\n\r\\ #a\x00\x01\ufeff🚚', 600, longest=5),
    ]
    undated_rows = [
        dict.fromkeys(LOG_FIELDS, value) | {"log_file": "undated"} for value in values
    ]
    for rows in (
        [*undated_rows, record("first")],
        [record("second", event_time="\ufeffmarked")],
    ):
        log_files.archive_by_day(make_df(spark, "server_log", rows), str(tmp_path))
    archived_df = log_files.read_archive(spark, str(tmp_path))
    assert Counter(
        collect_sorted_tuples(archived_df.filter("day = 'unknown'"), *LOG_FIELDS)
    ) == Counter((value,) * 30 for value in values)
    overwritten_df = archived_df.filter("day = '2025-03-03'")
    assert collect_sorted_tuples(
        overwritten_df, "event_time", "debug_query_string"
    ) == [("\ufeffmarked", "second")]
