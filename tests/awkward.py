"""Small edge-case datasets: ties, nulls, boundary values, duplicates and one hot key.

All data is synthetic, including the corrupted lines, payloads and files.
"""

import io
import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.schemas import DATASETS, DROPOFF, PICKUP, TRIP_COLUMNS, to_ddl

MIDNIGHT = datetime(2024, 3, 15)
MICROSECOND = timedelta(microseconds=1)
BIG_ID = 2**53
# Day, month and year boundaries, a leap day, New York's DST gap, and outlier dates.
PICKUP_TIMES = [
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31, 23, 45),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 26, 8, 15, 0, 250000),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2077, 9, 9, 9, 9, 9),
]
LANDING_TIMES = [
    datetime(2023, 3, 5),
    datetime(2024, 1, 2, 23, 59, 59, 750000),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    MIDNIGHT,
    datetime(2024, 4, 2, 6),
]


def write_datasets(data_dir: Path, datasets: Mapping[str, Iterable[dict]]) -> str:
    """Write each dataset to `data_dir` as Parquet; omitted datasets are written as empty tables."""
    data_dir.mkdir(exist_ok=True)
    for name, fields in DATASETS.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(fields)))
        table = pa.Table.from_pylist(list(datasets.get(name, [])), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def to_parquet_bytes(columns: Mapping | pa.Table, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()


class EdgeCaseGenerator(random.Random):
    """Generates datasets from low-cardinality values to force ties and key collisions."""

    def datasets(self) -> dict[str, list[dict]]:
        rows_by_dataset = {name: getattr(self, name)() for name in DATASETS}
        for rows in rows_by_dataset.values():
            self.shuffle(rows)
        return rows_by_dataset

    def maybe(self, value, null_rate: float = 0.06):
        return None if self.random() < null_rate else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 20

    def trip(self) -> dict:
        pickup = self.choice(PICKUP_TIMES) + timedelta(
            minutes=self.choice([0, 0, 15, 30, 60])
        )
        minutes = self.choice([-5, 0, 0.01, 15, 15, 30, 45, 180, 3000, 600_000])
        fare = self.choice(
            [10.0, 10.0, 10.0, 11.3, 12.5, 0.1, 30.0, 30.01, 900.0, 1e-7, 2.5e7]
        )
        tip = self.choice([0.0, 0.0, 0.2])
        values = [
            pickup,
            pickup + timedelta(minutes=minutes),
            self.choice([0, 1, 1, BIG_ID, BIG_ID + 1]),
            self.choice([0.0, 1.5, 4.0, 100.0, 8e4]),
            self.choice([1, 1, 1, 2, 3, 4, 99]),
            self.choice([1, 1, 1, 2, 3, 5, 99]),
            self.choice([1, 1, 2, 4]),
            fare,
            tip,
            0.0,
            self.choice([fare + tip] * 6 + [0.0, fare + 0.004, fare + 1]),
        ]
        return {name: self.maybe(value) for name, value in zip(TRIP_COLUMNS, values)}

    def raw_trips(self) -> list[dict]:
        trips = [self.trip() for _ in range(500)] + [dict.fromkeys(TRIP_COLUMNS)] * 3
        charges = [trip for trip in trips if trip["total_amount"]]
        refunded = self.choices(charges, k=40) + [charges[0]] * 30 + [self.trip()]
        refunds = [
            trip | {"total_amount": -(trip["total_amount"] or 1)} for trip in refunded
        ]
        return [
            trip
            | {
                "record_id": BIG_ID + index,
                "file_id": self.randrange(8),
                "landed_at": self.choice(LANDING_TIMES),
            }
            for index, trip in enumerate(
                self.with_copies(trips) + refunds + [charges[0]] * 200
            )
        ]

    def trip_changes(self) -> list[dict]:
        change_types = self.choices(["insert", "update", "update", "delete"], k=250)
        changes = [
            (self.trip() if change_type != "delete" else {})
            | {
                "change_id": change_id,
                "record_id": BIG_ID + self.choice([7, self.randrange(-30, 120)]),
                "change_type": change_type,
                "changed_at": self.choice(LANDING_TIMES[:3]),
            }
            for change_id, change_type in enumerate(change_types)
        ]
        return self.with_copies(changes)

    def trip_csv_lines(self) -> list[dict]:
        headers = [
            [*TRIP_COLUMNS],
            [name.upper() for name in reversed(TRIP_COLUMNS)],
            [*TRIP_COLUMNS, "service_fee"],
            [PICKUP, "remark", '"total_amount"', "Total_Amount", "Service_Fee"],
            ["total_amount"],
        ]
        files = [
            [",".join(names), *(self.csv_line(names) for _ in range(60))]
            for names in headers
        ]
        lines = [
            {"file_id": 5 + file_index, "line_no": line_no, "line_text": text}
            for file_index, file_lines in enumerate([*files, files[0][:1]])
            for line_no, text in enumerate(file_lines, 1)
        ]
        return [*lines, {"file_id": 30, "line_no": 2, "line_text": files[0][1]}]

    def csv_line(self, header: list[str]) -> str:
        edge_cases = [
            *(
                "2.0",
                "1.5",
                " 3 ",
                "1e2",
                "+4",
                ".5",
                "5.",
                "NaN",
                "Infinity",
                "1e999",
                "7d",
            ),
            *(
                '"1,5"',
                '""',
                '"say ""hi"", twice"',
                "99999999999999999999",
                "0x1F",
                "8 mi",
            ),
            *(
                "2024-02-30 10:00:00",
                "2024-1-2 03:04:05",
                "2024-01-02",
                "2024-01-02 24:00:00",
            ),
            *("2024-01-02T03:04:05", " 2024-03-10 02:30:00 ", "2024-01-02 03:04:60"),
        ]
        trip = self.trip() | {"service_fee": self.choice([0.0, 1.25, None])}
        values = [trip.get(name.lower().strip('"')) for name in header]
        texts = ["" if value is None else str(value) for value in values]
        fields = [
            self.choices([t, f'"{t}"', self.choice(edge_cases)], [7, 1, 2])[0]
            for t in texts
        ]
        line = ",".join(fields)
        malformed = [
            "",
            "  ",
            ",".join(header),
            line + ",1",
            line + '"',
            ",".join(fields[1:]),
        ]
        return self.choice(
            [line] * 20 + malformed + ['"' + "#," * 9000 + '"', "#" * 50_000 + ",,"]
        )

    def landed_files(self) -> list[dict]:
        return [
            {
                "file_id": file_id,
                "object_key": f"trips/dépôt {file_id}",
                "landed_at": self.choice(LANDING_TIMES[:2]),
                "size_bytes": self.randrange(1000),
                "etag": self.choice([None, None, "a", "a", "A", "", f"own {file_id}"]),
            }
            for file_id in range(2, 25)
        ]

    def taxi_zones(self) -> list[dict]:
        zones = [(1, "North", "Quay"), (2, "north", "Quay"), (3, None, "Île, Sud")]
        zones += [(5, "East", None), (6, "Unknown", "Idle")]
        return [dict(zip(DATASETS["taxi_zones"], zone)) for zone in zones]

    def remote_objects(self) -> list[dict]:
        body = to_parquet_bytes(
            {PICKUP: PICKUP_TIMES, "Total_Amount": range(len(PICKUP_TIMES))}
        )
        mistyped_body = to_parquet_bytes(
            {PICKUP: ["2024-03-10 02:30:00", "soon"], DROPOFF: [1, 2]}
        )
        responses = [
            ("https://a.example/m/1.parquet", 404, b"gone"),
            ("https://b.example/m/1.parquet?from=/x/y", 200, body),
            ("https://c.example/1.parquet", 299, body),
            ("https://a.example/M/1.PARQUET", 200, mistyped_body),
            ("https://a.example/_état [2]: 50%.parquet", 206, body),
            ("https://a.example/cut.parquet.gz", 200, body[:-9]),
            ("https://a.example/null.parquet", 200, None),
            ("https://a.example/moved.parquet", 300, body),
            ("https://a.example/folder/", 200, body),
            ("https://a.example/..", 200, body),
            ("https://a.example/" + "é" * 200 + ".parquet", 200, body),
            ("https://a.example/unlisted.parquet", 200, body),
        ]
        return [
            dict(zip(DATASETS["remote_objects"], response)) for response in responses
        ]

    def url_manifests(self) -> list[dict]:
        urls = [response["url"] for response in self.remote_objects()[:-1]]
        manifests = [
            None,
            "",
            "\n \t\r\n",
            "\n".join(urls),
            " \r\n\t".join([*urls, "# a remark", "?"]),
        ]
        manifests += ["\n".join(self.sample(urls, 4)) for _ in range(8)]
        return [
            {
                "manifest_id": manifest_id,
                "issued_at": self.choice(LANDING_TIMES),
                "url_list": text,
            }
            for manifest_id, text in enumerate(manifests)
        ]

    def payload(self, dataset: str | None) -> dict:
        def random_counter():
            return self.choice(
                [self.randrange(50)] * 12 + [BIG_ID + 1, 2.0, "7", None, True]
            )

        statements = [
            "SELECT a1, 2.50 FROM t_3 WHERE x IN (1, 2 ,3) AND y = 'it''s 4'",
            "select  A1,7\tFROM T_3\nwhere x in (5) and y = ''  ",
            "UPDATE é SET v = 'open 12",
            "select v2.5, 1.2.3, 4e5, ?, '" + "x''" * 4000 + "', " + "9, " * 4000 + "9",
            17,
        ]
        run = {
            "id": self.choice(["r1", "r1", "R1", f"r{self.randrange(40)}", 5]),
            "job": self.choice(["ingest", "mart", 3, None]),
            "phase": self.choice(["start", "start", "finish", "fail", "Finish"]),
        }
        labels = [
            {},
            {"a.b": 1, "a": {"b": 2}},
            {"": {"": None}, "K": [{"x": 1}]},
            {"a.b": "x"},
        ]
        usage = self.choice([{"total": random_counter()}, [1]])
        status = self.choice(["unhealthy"] * 6 + ["ok", "Unhealthy", 0])
        return {
            "docker.cpu": {
                "total": {"pct": self.choice([0.95, 1, 1e1, 0.91] * 3 + [0.9, "2"])}
            },
            "docker.memory": {
                "usage": usage,
                "limit": random_counter(),
                "total": {"pct": 1},
            },
            "docker.healthcheck": {"status": status},
            "docker.network": {
                "inbound": {"bytes": random_counter()},
                "outbound": {"bytes": random_counter()},
            },
            "docker.diskio": {
                "read": {"bytes": random_counter()},
                "inbound": {"bytes": 1},
            },
            "postgresql.database": {
                "name": self.choice(["mart", "mart", "idle", 1]),
                "transactions": {"commit": random_counter(), "rollback": 0},
                "blocks": {"hit": self.choice([0, 0, random_counter()]), "read": 0},
            },
            "postgresql.bgwriter": {
                "checkpoints": {"scheduled": random_counter()},
                "buffers": {"allocated": random_counter()},
            },
            "docker.info": {
                "containers": {"running": random_counter(), "stopped": random_counter()}
            },
            "postgresql.activity": {
                "state": self.choice(["active", "active", "idle"]),
                "query": self.choice(statements),
                "elapsed_ms": self.choice([1, 2.5, "3", None]),
            },
            "container.log": {
                "level": self.choice(
                    ["error", "ERROR", "Error", "error\n", "info", None]
                ),
                "message": self.choice(
                    ["disk full", "Disk full", f"took {random_counter()} ms", "", 4]
                ),
                "run": self.maybe(run, 0.4),
            },
        }.get(
            dataset,
            {"labels": self.choice(labels), "a": {"b": {"c": {"d": {"e": False}}}}},
        )

    def beat_events(self) -> list[dict]:
        datasets = [
            *["docker.cpu", "docker.healthcheck", "container.log"] * 2,
            *(
                "docker.memory",
                "docker.network",
                "docker.diskio",
                "docker.container",
                None,
            ),
            *(
                "postgresql.database",
                "postgresql.activity",
                "postgresql.bgwriter",
                "docker.info",
            ),
        ]
        events = []
        for event_id in self.sample(range(10**6), 2500):
            dataset = self.choice(datasets)
            text = json.dumps(self.payload(dataset))
            malformed = [
                None,
                "",
                text[:-1],
                text + " x",
                text * 2,
                text + "]",
                "[1]",
                "null",
                "{}",
            ]
            malformed += [text + ",0", text + ',{"end_of_text":0}']
            ts = MIDNIGHT + timedelta(seconds=10 * self.randrange(-70, 70))
            ts += self.choice([timedelta(0)] * 12 + [MICROSECOND, -timedelta(hours=1)])
            image = {
                "name": self.maybe(
                    self.choice(["postgres:15", "x/postgres-y", "Postgres"])
                )
            }
            name = self.maybe(self.choice(["db", "db", "db", "DB"]))
            beat = self.choice(
                ["metricbeat"] * 5 + ["Metricbeat", "metricbeatx", "my/beat =é%"]
            )
            events.append(
                {
                    "event_id": event_id,
                    "event_ts": ts,
                    "received_at": ts
                    + timedelta(minutes=self.choice([0, 0, 0, 0, -9, 9, 90])),
                    "metadata": self.maybe(
                        {"beat": self.maybe(beat), "version": self.maybe("8")}
                    ),
                    "host_name": self.choice(["h1", "h1", "h1", "h2"]),
                    "container": self.maybe(
                        {"id": "c", "name": name, "image": self.maybe(image)}
                    ),
                    "tags": self.choice([None, [], ["a", None], ["postgres_logs"]]),
                    "dataset": dataset,
                    "payload": self.choice(malformed) if self.random() < 0.08 else text,
                }
            )
        return self.with_copies(events)

    def scrape_samples(self) -> list[dict]:
        bounds = ("0.5", "10", "+Inf")
        buckets = [
            f'handler="{name}",le="{le}"' for name in ("/a", "/b,c") for le in bounds
        ]
        series = [
            *(("http_request_seconds_bucket", labels) for labels in buckets),
            ("http_request_seconds_bucket", 'handler="/a",le="2",role="x"'),
            ("http_request_seconds_bucket", 'handler="/no-total",le="1"'),
            ("http_request_seconds_bucket", 'le="+Inf",subhandler="/a"'),
            *[("up", ""), ("up", 'a="b"'), ("bytes_total", ""), ("threads", "")] * 2,
            *(("subtotal", ""), ("threads", 'name="x"')),
        ]
        edge_cases = [float("nan"), float("inf"), float("-inf"), 500.0, -3.0]
        samples = []
        for metric, labels in self.choices(series, k=3000):
            typical = (
                [0.0, 0.0, 0.0, 1.0, 2.0]
                if metric == "up"
                else [1.0, 2.0, 2.5, 4.0, 7.0]
            )
            ts = MIDNIGHT + timedelta(seconds=7.5 * self.randrange(-100, 100))
            ts += self.choice([timedelta(0)] * 12 + [MICROSECOND, timedelta(hours=2)])
            samples.append(
                {
                    "ts": ts,
                    "job": "nodes",
                    "endpoint": self.choices(["n1", "n2", "rare"], [80, 19, 1])[0],
                    "metric": metric,
                    "label_set": labels,
                    "sample_value": self.choice(typical * 10 + edge_cases),
                }
            )
        return self.with_copies(samples)

    def catalog_crawls(self) -> list[dict]:
        def random_column():
            name = self.maybe(
                self.choice(["trip_id", "Trip_ID", "daily.revenue", "é", "É", "x"])
            )
            return self.maybe(
                {"name": name, "data_type": self.choice(["int", "int", "INT", None])}
            )

        descriptions = [
            None,
            "",
            "Daily TRIP, daily!",
            "trips tripé 料金trip revenue2",
            "(revenue)",
        ]
        keys = {
            (self.choice([3, self.randrange(60)]), self.randrange(300))
            for _ in range(300)
        }
        crawls = [
            {
                "asset_id": asset_id,
                "crawled_at": MIDNIGHT + timedelta(minutes=minutes),
                "service": "store",
                "asset_name": self.choice(["mart.daily_trip", "misc"]),
                "owner_team": self.maybe("team", 0.5),
                "description": self.choice(descriptions),
                "tags": self.choice(
                    [None, [], [None], ["Sensitive"], ["x"], [None, "sensitive"]]
                ),
                "schema_fields": self.maybe(
                    [random_column() for _ in range(self.randrange(4))], 0.2
                ),
                "is_deleted": self.random() < 0.2,
            }
            for asset_id, minutes in sorted(keys)
        ]
        return self.with_copies(crawls)

    def lineage_edges(self) -> list[dict]:
        ids = self.sample(range(-20, 130), 150)
        chain = ids[:45]
        cycle = ids[45:52]
        dag = ids[52:60]
        random_graph = ids[60:110]
        edges = [
            *zip(chain, chain[1:]),
            *[(chain[3], chain[9]), (cycle[2], chain[40])],
            *[(ids[120], ids[120]), (chain[5], chain[5])],
            *zip(cycle, cycle[1:] + cycle[:1]),
            *zip(dag, dag[1:]),
            *zip(dag, dag[2:]),
            *((dag[-1], node) for node in ids[125:]),
            *(
                (self.choice(random_graph), self.choice(random_graph))
                for _ in range(55)
            ),
        ]
        return self.with_copies(
            [
                {"from_asset_id": a, "to_asset_id": b, "observed_at": MIDNIGHT}
                for a, b in edges
            ]
        )
