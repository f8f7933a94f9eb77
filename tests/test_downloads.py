"""Tests for downloading and decoding files. All hosts and corrupt files are synthetic."""

import io
import random
import urllib.error
from collections import Counter
from contextlib import nullcontext
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import to_parquet_bytes
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tripstrata.plans.bronze.fetch import fetch_new_objects, fetch_urls
from tripstrata.plans.bronze.sql import MANIFEST_FETCH_TO_BRONZE
from tripstrata.plans.silver.drifting_ingest import ingest_drifting_files
from tripstrata.schemas import TRIP_FIELDS
from tripstrata.sources.datasets import load
from tripstrata.sources.drifting import decode_bodies, decode_objects
from tripstrata.sources.objects import (
    ObjectFolder,
    StorageError,
    StoredObject,
    get_object_folder,
)
from tripstrata.sources.remote import IncompleteDownloadError, LiveHosts
from tripstrata.sources.table import Table

NOON = datetime(2024, 3, 10, 12, 0, 0, 123456)
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def parse_reference_value(value, data_type: str):
    if data_type == "timestamp_ntz":
        try:
            return (
                value
                if isinstance(value, datetime)
                else datetime.strptime(value, "%Y-%m-%d %X")
            )
        except (TypeError, ValueError):
            return None
    if value is None or (data_type == "bigint" and value != int(value)):
        return None
    return int(value) if data_type == "bigint" else float(value)


def compute_reference_records(data_dir: str, predicate: str) -> list[tuple]:
    records = []
    for url, _, body in collect_rows(
        run_sql(f"FROM remote_objects WHERE {predicate}", data_dir)
    ):
        try:
            table = pq.read_table(io.BytesIO(body or b""))
        except pa.ArrowInvalid:
            continue
        rows = table.rename_columns(
            [name.lower() for name in table.column_names]
        ).to_pylist()
        for row_no, row in enumerate(rows, 1):
            values = (
                parse_reference_value(row.get(name), data_type)
                for name, data_type in TRIP_FIELDS.items()
            )
            records.append((url, row_no, *values))
    return records


def compute_reference_daily_stats(data_dir: str) -> list[tuple]:
    landed_predicate = (
        f"url IN (SELECT url FROM ({MANIFEST_FETCH_TO_BRONZE}) WHERE status = 'landed')"
    )
    totals_by_day = {}
    for _, _, pickup, *_, total in compute_reference_records(
        data_dir, landed_predicate
    ):
        totals_by_day.setdefault(pickup and pickup.date(), []).append(total)

    def compute_stats(amounts: pd.Series) -> list:
        return (
            [amounts.mean(), amounts.max(), amounts.sum()]
            if len(amounts)
            else [None] * 3
        )

    return [
        (day, len(v), *compute_stats(pd.Series(v).dropna()))
        for day, v in totals_by_day.items()
    ]


def decode_test_bodies(spark, bodies: dict[str, bytes], **fields: str):
    files_df = spark.createDataFrame(
        list(bodies.items()), "url string, body_bytes binary"
    )
    return decode_bodies(files_df, fields)


def test_schema_drift_ingest_matches_per_file_reference(spark, filled_dir):
    expected = compute_reference_records(filled_dir, "http_status BETWEEN 200 AND 299")
    assert_rows_equal(ingest_drifting_files(spark, filled_dir), expected)


def test_decode_coerces_source_types(spark):
    # Source array, then the expected timestamp, bigint and double. Omitted values are null.
    cases = {
        "int8": (pa.array([-3], pa.int8()), None, -3, -3.0),
        "large uint64": (pa.array([2**64 - 1], pa.uint64()), None, None, 2.0**64),
        "exact uint64": (pa.array([2**53 + 1], pa.uint64()), None, 2**53 + 1, 2.0**53),
        "float32": (pa.array([2.5], pa.float32()), None, None, 2.5),
        "whole double": (pa.array([2.0]), None, 2, 2.0),
        "huge double": (pa.array([1e30]), None, None, 1e30),
        "decimal": (pa.array([Decimal("12.30")]), None, None, 12.3),
        "whole decimal": (pa.array([Decimal("12.00")]), None, 12, 12.0),
        "nanoseconds": (pa.array([NOON], pa.timestamp("ns", "UTC")), NOON, None, None),
        "text": (pa.array([str(DST_GAP_TIME)]).dictionary_encode(), DST_GAP_TIME),
        "impossible text": (pa.array(["2024-02-30 00:00:00"]),),
        "number as text": (pa.array(["7"]),),
        "date": (pa.array([date(2024, 1, 1)]),),
        "boolean": (pa.array([True]),),
        "list": (pa.array([[1]]),),
        "null": (pa.nulls(1),),
    }
    bodies = {
        name: to_parquet_bytes(dict.fromkeys("TID", case[0]))
        for name, case in cases.items()
    }
    records_df = decode_test_bodies(
        spark, bodies, t="timestamp_ntz", i="bigint", d="double"
    ).records
    expected = [
        (name, 1, *(*case, None, None, None)[1:4]) for name, case in cases.items()
    ]
    assert_rows_equal(records_df, expected)


def test_decode_handles_missing_and_duplicate_columns(spark):
    bodies = {
        "none": to_parquet_bytes({"other": [1, 2]}),
        "two": to_parquet_bytes({"N": [1], "n": [2]}),
        "no rows": to_parquet_bytes({"n": pa.array([], pa.int64())}),
    }
    result = decode_test_bodies(spark, bodies, n="bigint")
    assert_rows_equal(
        result.records, [("none", 1, None), ("none", 2, None), ("two", 1, 1)]
    )
    assert result.unreadable.isEmpty()


def test_split_decode_rejects_entire_object_with_corrupt_row_group(spark, tmp_path):
    body = to_parquet_bytes(
        {"n": range(1, 1001)}, row_group_size=100, use_dictionary=False
    )
    page_offset = (
        pq.ParquetFile(io.BytesIO(body))
        .metadata.row_group(8)
        .column(0)
        .data_page_offset
    )
    folder = get_object_folder(spark, str(tmp_path))
    folder.put("sound", [body])
    folder.put("damaged", [body[:page_offset], b"\xff" * 40, body[page_offset + 40 :]])
    files_df = spark.createDataFrame(
        [(key, key, len(body)) for key in ("sound", "damaged")],
        ["url", "object_key", "n_bytes"],
    )
    result = decode_objects(
        files_df, folder, {"n": "bigint"}, part_bytes=len(body) // 3
    )
    assert_rows_equal(result.records, [("sound", n, n) for n in range(1, 1001)])
    assert_rows_equal(result.unreadable.select("url"), [("damaged",)])


def test_storage_failure_is_not_treated_as_file_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size):
            raise OSError("connection reset")

    with pytest.raises(StorageError):
        pq.ParquetFile(StoredObject(FailingStream(to_parquet_bytes({"n": [1]}))))


def test_randomly_corrupted_files_do_not_affect_valid_file(spark):
    body = to_parquet_bytes(
        {"n": range(50), "t": [str(DST_GAP_TIME)] * 50}, compression="none"
    )
    rng, bodies = random.Random(0), {"sound": body}
    for i in range(2000):
        corrupted = bytearray(body)
        corrupted[rng.randrange(len(body))] = rng.randrange(256)
        bodies[f"damaged {i}"] = bytes(corrupted)
    records_df, unreadable_df = decode_test_bodies(
        spark, bodies, n="bigint", t="timestamp_ntz"
    )
    assert_rows_equal(
        records_df.where("url = 'sound'"),
        [("sound", n + 1, n, DST_GAP_TIME) for n in range(50)],
    )
    assert (
        unreadable_df.count() > 100 and records_df.join(unreadable_df, "url").isEmpty()
    )


def test_live_fetch_deduplicates_and_never_overwrites_objects(spark, tmp_path):
    for name, body in {
        "a/one.gz": b"first",
        "b/one.gz": b"mirror",
        "a/two": b"",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(body)
    names = ["a/one.gz", "b/one.gz", "a/two", "a/absent"]
    urls_df = spark.createDataFrame(
        [((tmp_path / name).as_uri(),) for name in names], ["url"]
    )
    bronze = get_object_folder(spark, str(tmp_path / "bronze"))

    def fetch(hosts: LiveHosts) -> list[str]:
        status_by_url = {
            row.url: row.status for row in fetch_urls(urls_df, hosts, bronze).collect()
        }
        return [status_by_url[(tmp_path / name).as_uri()] for name in names]

    file_hosts = LiveHosts(2, schemes=("file",))
    assert fetch(LiveHosts(2)) == ["failed"] * 4
    assert fetch(file_hosts) == ["landed", "duplicate", "landed", "failed"]
    (tmp_path / "a/one.gz").write_bytes(b"changed")
    assert fetch(file_hosts) == ["conflict", "duplicate", "landed", "failed"]
    stored = {
        file.name: file.read_bytes() for file in (tmp_path / "bronze/trips").iterdir()
    }
    assert stored == {"one.gz": b"first", "two": b""}


def test_incomplete_download_leaves_no_object(tmp_path, monkeypatch):
    class TruncatedResponse(io.BytesIO):
        status, headers = 200, {"Content-Length": "100"}

    monkeypatch.setattr(
        "urllib.request.urlopen", lambda url, timeout: TruncatedResponse(b"only this")
    )
    with pytest.raises(IncompleteDownloadError), LiveHosts().request(
        "https://files.example/key"
    ) as response:
        ObjectFolder(f"file:{tmp_path}").put("key", response[1])
    assert list(tmp_path.iterdir()) == []


class FlakyHosts:
    """Fake hosts that log requests to a file. Each URL on host N fails mid-download N times."""

    def __init__(self, journal):
        self.journal = journal
        journal.touch()

    def statuses(self, urls_df):
        return urls_df.selectExpr("url", "200 AS http_status")

    def prepare(self, requests_df):
        journal = self.journal

        def stream_body(url: str):
            journal.write_text(f"{journal.read_text()}{url}\n")
            yield b"content"
            if journal.read_text().count(url) <= int(url[0]):
                raise IncompleteDownloadError

        return requests_df.repartition(1), lambda row: nullcontext(
            (200, stream_body(row["url"]))
        )


def test_failed_downloads_retry_then_fall_back_to_next_mirror(spark, tmp_path):
    urls_df = spark.createDataFrame([("1/a",), ("9/a",), ("9/c",)], ["url"])
    hosts = FlakyHosts(tmp_path / "requests")
    bronze = get_object_folder(spark, str(tmp_path))
    manifest_df = spark.createDataFrame(
        [(1, "9/b"), (2, "0/b"), (2, "1/b")], ["run_date", "url"]
    )
    assert_rows_equal(
        fetch_urls(urls_df, hosts, bronze).select("url", "status"),
        [("1/a", "landed"), ("9/a", "duplicate"), ("9/c", "failed")],
    )
    fetch_log = Table(spark, str(tmp_path / "log"))
    statuses_df = fetch_new_objects(manifest_df, hosts, bronze, fetch_log).select(
        "url", "status"
    )
    assert_rows_equal(
        statuses_df, [("9/b", "failed"), ("0/b", "landed"), ("1/b", "skipped")]
    )

    request_log = hosts.journal.read_text()
    assert Counter(request_log.split()) == {"1/a": 2, "9/c": 3, "9/b": 3, "0/b": 1}
    assert {
        row.status
        for row in fetch_new_objects(manifest_df, hosts, bronze, fetch_log).collect()
    } == {"skipped"}
    assert hosts.journal.read_text() == request_log and fetch_log.read().count() == 6


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (urllib.error.HTTPError("", 403, "Forbidden", None, None), 403),
        (TimeoutError(), None),
    ],
)
def test_status_handles_http_errors_and_timeouts(monkeypatch, error, status):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", failing_urlopen)
    assert LiveHosts().status("https://files.example/key") == status
