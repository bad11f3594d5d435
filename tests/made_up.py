"""Test data generators. All data is synthetic, and much of it is deliberately corrupted."""

import gzip
import io
import math
import random
import tarfile
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tractwise.districts import ATTRIBUTE_COLUMNS, CATEGORY, NUMERIC_COLUMNS, VALUE

NAN, INF = math.nan, math.inf
START = datetime(2024, 3, 1, tzinfo=UTC)
HEADER = ",".join(ATTRIBUTE_COLUMNS)
VALID_LINE = "-38.5,27.25,30,880,129,322,126,8.3252,452600,NEAR BAY"

# Code point order differs from UTF-16 order for the last two categories.
CATEGORIES = ("<1H OCEAN", "INLAND", "it's ${odd} \\", "", "ＢＡＹ", "🌊 SHORE")

EDGE_CASE_LINES = (
    VALID_LINE,
    VALID_LINE,
    '"1","2.","+.5"," 4 ","","NA","7e0","-8E-1","9","say ""hi"", twice"',
    "NA,N/A,NaN,null,NULL,,-0,0,1e308,NULL",
    "1,2,3,4,5,6,7,8,9, Îlot ",
    "1,2,3,4,5,6,7,8,9,",
    "1,2,3,4,5,6,7,8,9,a\rb",
    "",
    " ",
    HEADER,
    "1,2,3,4,5,6,7,8,9",
    "1,2,3,4,5,6,7,8,9,x,y",
    "1,2,3,4,5,6,7,8,1e999,x",
    "1d,2,3,4,5,6,7,8,9,x",
    "Infinity,2,3,4,5,6,7,8,9,x",
    " NA,2,3,4,5,6,7,8,9,x",
    "\t1,2,3,4,5,6,7,8,9,x",
    "١,2,3,4,5,6,7,8,9,x",
    '1,2,3,4,5,6,7,8,"9,000",x',
    '1,2,3,4,5,6,7,8,9,"open',
    '1,2,3,4,5,6,7,8,9,"a"b',
    '1,2,3,4,5,6,7,8,9,a"b',
)

CSV_FILES = (
    "\n".join([HEADER, *EDGE_CASE_LINES]) + "\n",
    "\ufeff\r\n\r\n" + "\r\n".join([HEADER, *EDGE_CASE_LINES]),
    f"{VALID_LINE}\n{VALID_LINE}\n",
    f"\ufeff{HEADER}",
    'id,"a ""b""",,big,gap\n1,2.5,x,9223372036854775808,NA\n-2, 3 ,y,1,4\n1,2\n',
    '"broken,header\n1,2\n',
    "\n\n",
    "",
    None,
)


def tar_bytes(members: Iterable[tuple[str, bytes | str]]) -> bytes:
    """Build an uncompressed tar. String content is a symlink target, or a directory if empty."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            member = tarfile.TarInfo(name)
            if isinstance(content, bytes):
                member.size = len(content)
                archive.addfile(member, io.BytesIO(content))
            else:
                member.type = tarfile.SYMTYPE if content else tarfile.DIRTYPE
                member.linkname = content
                archive.addfile(member)
    return buffer.getvalue()


def make_edge_case_archives() -> list[bytes | None]:
    """Return four readable archives followed by six unreadable ones."""
    valid_csv = f"{HEADER}\n{VALID_LINE}\n".encode()
    mixed_tar = tar_bytes(
        [
            ("export", ""),
            ("notes.txt", valid_csv),
            ("latest.csv", "notes.txt"),
            ("pending.csv", b""),
            *(
                (f"export/{i}.CSV", text.encode())
                for i, text in enumerate(CSV_FILES[:-1])
            ),
            ("../escape.csv", valid_csv + b"1,2,3,4,5,6,7,8,9,bad \xff byte\n"),
            ("/relevé.csv", valid_csv),
            ("a..b.csv", valid_csv),
        ]
    )
    mixed_tgz = gzip.compress(mixed_tar)
    two_file_tar = tar_bytes([("a.csv", valid_csv), ("b.csv", valid_csv)])
    readable = [
        mixed_tgz,
        mixed_tgz,
        gzip.compress(tar_bytes([("x", b"")])),
        gzip.compress(tar_bytes([])),
    ]
    truncated = [
        mixed_tgz[:-200],
        mixed_tgz[:-4],
        gzip.compress(two_file_tar[:1024]),
        gzip.compress(two_file_tar[:1600]),
    ]
    return [*readable, None, mixed_tar, *truncated]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all seven input tables as Parquet files."""
    rng = random.Random(7)
    ids = rng.sample(range(-50, 3000), 420)
    districts = [_generate_district(rng, row_id) for row_id in ids]
    districts += [districts[0] | {"row_id": row_id} for row_id in (2**62, -(2**62))]
    revised = [
        *districts[:40],
        *(_generate_district(rng, row_id) for row_id in [*ids[40:70], 5000, 5001]),
    ]
    revised[1] = revised[1] | {"town_id": 99}
    revised[2] = revised[2] | {CATEGORY: "inland"}
    review_keys = [*ids[:30], *[ids[0]] * 50, None, None, 7777, 7777]

    def sample_row_id() -> int:
        return rng.choice([9000, rng.randrange(9001, 9060), rng.choice(ids[:20])])

    def sample_timestamp() -> datetime:
        return START + timedelta(
            hours=12 * rng.randrange(50), seconds=rng.choice([0, 0, 1, -1])
        )

    requests = []
    for request_id in rng.sample(range(1000), 240):
        inputs = _generate_district(rng, sample_row_id())
        del inputs[VALUE]
        if rng.random() < 0.05:
            inputs[CATEGORY] = "inland"
        requests.append(
            {"request_id": request_id, "requested_at": sample_timestamp(), **inputs}
        )
    reports = [
        {
            "report_id": report_id,
            "row_id": None if rng.random() < 0.03 else sample_row_id(),
            "reported_at": sample_timestamp(),
            VALUE: _generate_district(rng, 0)[VALUE],
        }
        for report_id in range(200)
    ]
    ingested_tables = {
        "new_districts": [*requests, *requests[::7]],
        "reported_values": [*reports, *reports[::7]],
        "district_files": [
            {"file_id": i - 1, "file_name": "x.csv", "content": text}
            for i, text in enumerate(CSV_FILES)
        ],
        "district_archives": [
            {"archive_id": 5 - i, "file_name": "x.tgz", "content": data}
            for i, data in enumerate(make_edge_case_archives())
        ],
    }
    tables = {
        "districts": districts,
        "revised_districts": revised,
        "review_keys": [{"row_id": key} for key in review_keys],
    }
    for name, rows in ingested_tables.items():
        tables[name] = [row | {"received_at": START} for row in rows]
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")


def _generate_district(rng: random.Random, row_id: int) -> dict:
    households = float(rng.randrange(50, 900))
    income = (
        rng.choice([-2.0, 0.0, 1.5, 6.0]) if rng.random() < 0.1 else rng.uniform(0.5, 9)
    )
    house_value = 60_000 + 40_000 * income + rng.gauss(0, 30_000)
    clean_values = [
        round(rng.uniform(-41, -33), 2),
        round(rng.uniform(22, 31), 2),
        float(rng.randrange(1, 12)),
        households * rng.randrange(3, 8),
        households + rng.randrange(90),
        households * rng.uniform(1.5, 4),
        households,
        income,
        min(round(house_value, -2), 380_000.0),
    ]
    edge_cases = [rng.choice([None, NAN, INF, -INF, 0.0, -0.0]) for _ in clean_values]
    values = [
        edge_case if rng.random() < 0.04 else x
        for x, edge_case in zip(clean_values, edge_cases, strict=True)
    ]
    return {
        "row_id": row_id,
        **dict(zip(NUMERIC_COLUMNS, values, strict=True)),
        CATEGORY: None if rng.random() < 0.03 else rng.choice(CATEGORIES),
        "town_id": rng.choice([9, None, rng.randrange(150), rng.randrange(150), 9]),
    }
