"""Download files from live hosts or from a table of recorded responses.

Both host types provide `statuses` to check URLs, and `prepare` to pair rows that have a `url` with
a `Transport` that fetches the body. Tasks write response bodies directly to the object folder.
"""

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tripstrata.session import get_shuffle_partitions
from tripstrata.sources.objects import ObjectConflictError, ObjectFolder, iter_chunks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_SCHEMA = pa.schema({"url": pa.string(), "http_status": pa.int32()})
DOWNLOAD_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "object_key": pa.string(),
        "status": pa.string(),
        "http_status": pa.int32(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
TRANSFER_ERRORS = (OSError, ValueError, http.client.HTTPException)
MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 1
ROWS_PER_BATCH = 1000

# HTTP status and response body. The status is None if there was no response.
TransportResponse = tuple[int | None, Iterable[bytes]]
Transport = Callable[[dict], AbstractContextManager[TransportResponse]]


class IncompleteDownloadError(Exception):
    """The response body was not received in full."""


@dataclass(frozen=True)
class RecordedHosts:
    """Replays a table of `url`, `http_status` and `body_bytes`, such as a crawl archive."""

    responses: DataFrame

    def statuses(self, urls_df: DataFrame) -> DataFrame:
        return urls_df.join(self.responses.select("url", "http_status"), "url", "left")

    def prepare(self, requests_df: DataFrame) -> tuple[DataFrame, Transport]:
        joined_df = requests_df.join(self.responses, "url", "left")
        return (
            joined_df.repartition(
                get_shuffle_partitions(requests_df.sparkSession), "object_key"
            ),
            lambda row: nullcontext((row["http_status"], [row["body_bytes"] or b""])),
        )


@dataclass(frozen=True)
class LiveHosts:
    """Sends live requests from `parallel_requests` tasks, opening only the allowed `schemes`."""

    parallel_requests: int = 16
    timeout_seconds: float = 30
    schemes: tuple[str, ...] = ("http", "https")

    def statuses(self, urls_df: DataFrame) -> DataFrame:
        """Return each `url` with its `http_status`, which is null if there was no response."""

        def fetch_statuses(rows: Iterator[dict]) -> Iterator[dict]:
            return (row | {"http_status": self.status(row["url"])} for row in rows)

        return _map_rows(
            urls_df.repartition(self.parallel_requests, "url"),
            fetch_statuses,
            STATUS_SCHEMA,
        )

    def prepare(self, requests_df: DataFrame) -> tuple[DataFrame, Transport]:
        partitioned_df = requests_df.repartition(self.parallel_requests, "object_key")
        return partitioned_df, lambda row: self.request(row["url"])

    def status(self, url: str) -> int | None:
        """Fetch the status with HEAD. Some hosts reject HEAD, so fall back to GET on a non-2xx."""
        for method in ("HEAD", "GET"):
            with self.request(url, method) as (status, _):
                if status is None or is_success(status):
                    break
        return status

    @contextmanager
    def request(self, url: str, method: str = "GET") -> Iterator[TransportResponse]:
        try:
            if url.partition(":")[0].lower() not in self.schemes:
                raise ValueError(f"scheme not allowed: {url}")
            http_request = urllib.request.Request(url, method=method)
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as error:
            yield error.code, []
        except TRANSFER_ERRORS:
            yield None, []
        else:
            with response:
                yield response.status or http.client.OK.value, _iter_response_body(
                    response
                )


Hosts = RecordedHosts | LiveHosts


def is_success(status: int | None) -> bool:
    return status is not None and 200 <= status <= 299


def download_with_fallback(
    mirrors_df: DataFrame, hosts: Hosts, folder: ObjectFolder, *order_by: str
) -> DataFrame:
    """Download each `object_key` from its first working `url`, sorted by `order_by`.

    Return one row per URL tried, with `status` 'landed', 'failed', or 'conflict' if the key already
    holds different content. Storage errors are not caught: they fail the task, and Spark retries it.
    """
    requests_df, transport = hosts.prepare(mirrors_df)

    def download_partition(rows: Iterator[dict]) -> Iterator[dict]:
        stored_key = None
        for row in rows:
            if row["object_key"] != stored_key:
                result = _download(row, transport, folder)
                stored_key = None if result["status"] == "failed" else row["object_key"]
                yield {"url": row["url"], "object_key": row["object_key"]} | result

    return _map_rows(
        requests_df.sortWithinPartitions("object_key", *order_by),
        download_partition,
        DOWNLOAD_SCHEMA,
    )


def find_missing_objects(keys_df: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Return the distinct `object_key` values that don't exist in the folder."""

    def filter_missing(rows: Iterator[dict]) -> Iterator[dict]:
        return (row for row in rows if not folder.exists(row["object_key"]))

    num_partitions = get_shuffle_partitions(keys_df.sparkSession)
    distinct_keys_df = (
        keys_df.select("object_key")
        .distinct()
        .repartition(num_partitions, "object_key")
    )
    return _map_rows(
        distinct_keys_df, filter_missing, pa.schema({"object_key": pa.string()})
    )


def _download(row: dict, transport: Transport, folder: ObjectFolder) -> dict:
    """Download one object. Incomplete transfers are retried; failed requests are not."""
    for attempt in range(MAX_ATTEMPTS):
        time.sleep(attempt * RETRY_DELAY_SECONDS)
        with transport(row) as (status, body):
            result = {"http_status": status}
            if not is_success(status):
                break
            try:
                return (
                    result
                    | {"status": "landed"}
                    | folder.put(row["object_key"], body)._asdict()
                )
            except ObjectConflictError as conflict:
                return result | {"status": "conflict"} | conflict.stored._asdict()
            except IncompleteDownloadError:
                continue
    return result | {"status": "failed"}


def _iter_response_body(response) -> Iterator[bytes]:
    received_bytes = 0
    try:
        for chunk in iter_chunks(response):
            received_bytes += len(chunk)
            yield chunk
        expected_bytes = int(response.headers.get("Content-Length", received_bytes))
    except TRANSFER_ERRORS as error:
        raise IncompleteDownloadError(
            f"broke off after {received_bytes} bytes"
        ) from error
    if received_bytes != expected_bytes:
        raise IncompleteDownloadError(f"got {received_bytes} of {expected_bytes} bytes")


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        for chunk in batched(results, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
