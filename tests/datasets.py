"""Builders for input tables. All records, including corrupted ones, are synthetic test data."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crashlens.operators.csv_records import COLLISION_HEADERS
from crashlens.rules import FACTOR_GROUPS, VEHICLE_RULES
from crashlens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Column name -> (typical values, edge-case values).
_SAMPLE_VALUES = {
    "date_text": (
        [
            "1/1/2022",
            "02/28/2022",
            "3/13/2022",
            "10/5/2022",
            "2/1/2022",
            "2/3/2023",
            "11/6/2023",
        ],
        [
            None,
            "",
            "2/29/2022",
            "2/29/2020",
            "1/1/2022\n",
            " 1/1/2022",
            "2/9/2021",
            "１/1/2022",
        ],
    ),
    "time_text": (
        [
            "0:00",
            "0:30",
            "2:30",
            "5:59",
            "6:00",
            "09:05",
            "9:05",
            "12:00",
            "17:59",
            "23:59",
        ],
        [None, "", "24:00", "9:5", "9:05:00", "9:05\n", "99999999999:00"],
    ),
    "borough": (
        ["EAST", "EAST", "WEST", None],
        ["", "other", "East", "EAST ", "É=1 * ${x}'\\"],
    ),
    "street": (
        ["RING ROAD", "RING ROAD", "MILL LANE", "ring road"],
        [None, "", "🛣", "￮"],
    ),
    "cross_street": (["A", "B", "C", None], ["", "a", "RING ROAD"]),
    "injured": ([0, 0, 0, 0, 1, 4, 5], [None, -1, 2**31 - 1]),
    "killed": ([0], [None, -1, 1]),
    "factor": (
        ["Unspecified", "Unsafe Speed", "Glare", "Illnes"],
        [
            None,
            "",
            "Illness",
            "unsafe speed",
            "Glare ",
            "Gl🛵re",
            "Téxtíng",
            "x" * 3000,
        ],
    ),
    "vehicle": (
        ["Sedan", "4 dr SEDAN", "Station Wagon/SUV", "Motorbike", "Truck Cab"],
        [
            None,
            "",
            "null",
            "ＢＵＳ",
            'Van 144", long',
            "Tow\\Truck",
            "x" * 3000 + "taxi",
        ],
    ),
    "vehicle_2": (["Sedan", "Bike", None], ["", "Tank"]),
    "latitude": ([31.25, 31.5], [None, 0.0, -0.0, float("nan")]),
    "longitude": ([-41.501, -41.506, -41.511], [None, 0.0, 1e300, float("-inf")]),
}


def record(collision_id=1, **changes):
    """Build a valid collision record in the study year, overriding fields with ``changes``."""
    return {
        "collision_id": collision_id,
        "date_text": "3/4/2022",
        "time_text": "9:30",
        "borough": "EAST",
        "injured": 0,
        "killed": 0,
        "factor": "Glare",
        "vehicle": "Sedan",
        **changes,
    }


def make_message(message_id, collision_id, day=0, **changes):
    """Build a feed message published ``day`` days after March 1 of the study year."""
    published_at = datetime(2022, 3, 1) + timedelta(days=day)
    return record(
        collision_id, message_id=message_id, published_at=published_at, **changes
    )


def make_arrow_table(table_name, rows):
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the schema of input table ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder, **rows):
    """Write all input tables. Lookup tables default to the standard rows; ``None`` skips a table."""
    defaults = {
        "factor_groups": [
            {"factor": f, "factor_group": g} for f, g in FACTOR_GROUPS.items()
        ],
        "vehicle_rules": [rule._asdict() for rule in reversed(VEHICLE_RULES)],
    }
    for name in SCHEMAS:
        table_rows = rows.get(name, defaults.get(name, []))
        if table_rows is not None:
            pq.write_table(
                make_arrow_table(name, table_rows), Path(folder) / f"{name}.parquet"
            )
    return str(folder)


def make_edge_case_records(count, seed):
    """Generate low-cardinality records to force ties, with edge cases in about 1 in 12 fields."""
    rng = random.Random(seed)
    return [
        record(
            i,
            **{
                name: rng.choice(v[rng.random() < 1 / 12])
                for name, v in _SAMPLE_VALUES.items()
            },
        )
        for i in range(-5, count - 5)
    ]


def make_edge_case_messages(count, seed):
    """Generate shuffled messages with redeliveries, tied timestamps and key skew.

    About a third of the messages share one collision ID.
    """
    rng = random.Random(seed)
    messages = [
        {
            **payload,
            "message_id": message_id,
            "collision_id": 7 if rng.random() < 1 / 3 else rng.randrange(300, 500),
            "published_at": datetime(2022, 3, 13, 2, 30)
            + timedelta(hours=43 * rng.randrange(9)),
        }
        for message_id, payload in enumerate(make_edge_case_records(count, seed))
    ]
    messages += rng.choices(messages, k=count // 3)
    rng.shuffle(messages)
    return messages


def to_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", " ")


def to_csv_lines(records, columns=tuple(COLLISION_HEADERS)):
    """Return a CSV header followed by one line per record."""
    header = to_csv_line(COLLISION_HEADERS.get(name, name) for name in columns)
    return [
        header,
        *(to_csv_line(row.get(name) for name in columns) for row in records),
    ]


def make_edge_case_files():
    """Return CSV lines keyed by file name, with varying headers and malformed lines."""
    standard_lines = to_csv_lines(make_edge_case_records(120, seed=3))
    # Synthetic test lines, corrupted on purpose.
    malformed_lines = [
        "",
        standard_lines[0],
        standard_lines[1],
        "1/2/2022,1:00",
        "1/2/2022,1:00,EAST,+1,00,Glare,Bus,surplus",
        '"1/2/2022","1:00","","1","0","Glare",""""',
        "1/2/2022,1:00,EAST,two,0,Glare,Bus",
        "1/2/2022,1:00,EAST, 1,0,Glare,Bus",
        "1/2/2022,1:00,EAST,0,9999999999,Glare,Bus",
        ",,,,,,",
        " ",
    ]
    reordered_columns = ["latitude", *reversed(COLLISION_HEADERS), "collision_id"]
    return {
        "standard.csv": standard_lines + malformed_lines,
        "re ordered+100%.csv": to_csv_lines(
            make_edge_case_records(90, seed=4), reordered_columns
        ),
        "narrow.csv": to_csv_lines(
            make_edge_case_records(20, seed=5), ["vehicle", "date_text", "a, b"]
        ),
        "header_only.csv": standard_lines[:1],
    }


def write_edge_case_tables(folder):
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in make_edge_case_files().items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    lines += [
        {"file_name": "_headless é.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(to_csv_lines([record()]), start=2)
    ]
    random.Random(6).shuffle(lines)
    return write_tables(
        folder,
        collisions=make_edge_case_records(400, seed=1),
        collision_feed=make_edge_case_messages(300, seed=2),
        export_lines=lines,
    )


def write_files(folder, lines_by_file):
    """Write a text file for each (name, lines) entry."""
    for name, lines in lines_by_file.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(folder)


def read_export_files(data_dir):
    """Read the ``export_lines`` table in ``data_dir`` and group its lines by file name."""
    lines_by_file = {}
    lines = pq.read_table(f"{data_dir}/export_lines.parquet").sort_by("line_no")
    for line in lines.to_pylist():
        lines_by_file.setdefault(line["file_name"], []).append(line["line_text"])
    return lines_by_file
