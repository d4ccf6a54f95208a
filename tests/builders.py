"""Builders for small test input tables. All rows are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedpulse.sources import schemas
from feedpulse.sources.logs import FEED, MESSAGES

_ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
}
SCHEMAS = {
    "feed_actions": FEED.schema,
    "message_actions": MESSAGES.schema,
    "feed_export": schemas.EXPORT_LINES,
    "message_export": schemas.EXPORT_LINES,
    "cube_history": schemas.CUBE,
    "experiments": schemas.EXPERIMENTS,
}
_DEFAULT_ATTRIBUTES = {
    "os": "iOS",
    "gender": 1,
    "age": 30,
    "country": "Northland",
    "source": "organic",
}


def _event(ts: str | datetime, user_id: int, **fields) -> dict:
    event_time = datetime.fromisoformat(ts) if isinstance(ts, str) else ts
    return {
        "ts": event_time,
        "user_id": user_id,
        **_DEFAULT_ATTRIBUTES,
        "loaded_at": event_time,
        **fields,
    }


def feed_row(
    ts: str | datetime, user_id: int, action: str | None = "view", **fields
) -> dict:
    return _event(
        ts, user_id, **{"post_id": 1, "action": action, "exp_group": 0, **fields}
    )


def message_row(
    ts: str | datetime, user_id: int, receiver_id: int | None, **fields
) -> dict:
    return _event(ts, user_id, receiver_id=receiver_id, **fields)


def unit_rows(
    ts: str, user_id: int, exp_group: int, likes: int, views: int, **fields
) -> list[dict]:
    """Build the feed rows for one experiment unit."""
    actions = ["like"] * likes + ["view"] * views or ["share"]
    return [
        feed_row(ts, user_id, action, exp_group=exp_group, **fields)
        for action in actions
    ]


def cube_row(day: str, dimension: str, value: str, *counters: int) -> dict:
    return dict(
        zip(
            schemas.CUBE,
            (date.fromisoformat(day), dimension, value, *counters, 0, 0, 0, 0, 0, 0),
        )
    )


def experiment_row(
    experiment_id: int, start: str, end: str | None, control: int, treatment: int
) -> dict:
    dates = (day and date.fromisoformat(day) for day in (start, end))
    return dict(
        zip(schemas.EXPERIMENTS, (experiment_id, None, *dates, control, treatment))
    )


def export_line(row: dict, schema: schemas.Schema) -> str:
    values = {**row, "ts": row["ts"].isoformat(" ", "seconds")}
    return "\t".join(
        r"\N" if values[name] is None else str(values[name]) for name in schema
    )


def arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table_name].items()}
        ),
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to a data directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def append_file(folder: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append a part file to a table directory, with a later modification time than the existing files."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:03d}.parquet"
    pq.write_table(arrow_table(table_name, rows), path)
    os.utime(path, (1_700_000_000 + part_number,) * 2)


def edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all six tables with nulls, ties, duplicates, boundary timestamps, long gaps, late rows and user skew."""
    rng = random.Random(seed)
    user_ids = [-(2**63), -5, 0, 2**63 - 1, *range(1, 90)]
    # Events cluster within a few hours of these midnights, with multi-day gaps in between.
    midnights = [
        datetime(2022, 5, 28) + timedelta(days=n)
        for n in (0, 4, 10, 11, 14, 16, 17, 20, 23, 26, 27, 29, 30, 31)
    ]
    attribute_values = {
        "os": ["iOS", "Android", "ios", "", "unknown", "Ａ", "\U0001f4f1", None],
        "gender": [0, 1, None],
        "age": [-1, 0, 19, 25, 255, None],
        "country": [
            "Northland",
            "Northland ",
            "Café",
            "Café",
            'a,"b"|c',
            "unknown",
            None,
        ],
        "source": ["organic", "ads", "", "unknown", "x" * 300, None],
    }
    user_profiles = {
        user_id: {name: rng.choice(values) for name, values in attribute_values.items()}
        for user_id in user_ids
    }
    first_midnight_index = {
        user_id: rng.randrange(len(midnights)) * rng.randrange(2)
        for user_id in user_ids
    } | {1: 0}

    def generate_event() -> dict:
        user_id = 1 if rng.random() < 1 / 3 else rng.choice(user_ids)
        offset_seconds = rng.randrange(-6 * 3600, 2 * 3600)
        ts = rng.choice(midnights[first_midnight_index[user_id] :]) + timedelta(
            seconds=offset_seconds - offset_seconds % rng.choice([1, 60, 900])
        )
        load_delay = rng.choice(
            [0, 0, 0, 5, 5, 5, 60, 900, 901, 3600, 22 * 3600, -1000]
            + [47 * 3600] * (ts.day % 3 == 0)
        )
        attributes = {
            name: rng.choice(attribute_values[name]) if rng.random() < 0.1 else value
            for name, value in user_profiles[user_id].items()
        }
        return _event(
            ts, user_id, loaded_at=ts + timedelta(seconds=load_delay), **attributes
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        exact_duplicates = [row for row in rng.sample(rows, 12) for _ in range(40)]
        reloaded_rows = [
            {**row, "loaded_at": row["loaded_at"] + timedelta(hours=1)}
            for row in rng.sample(rows, 50)
        ]
        return sorted(
            rows + exact_duplicates + reloaded_rows, key=lambda row: row["loaded_at"]
        )

    feed = [generate_event() for _ in range(4000)]
    for row in feed:
        row["post_id"] = rng.choice([None, -1, 7, 7, *range(60)])
        row["action"] = rng.choice(
            ["view"] * 8 + ["like"] * 4 + ["View", "like ", "", None]
        )
        row["exp_group"] = (
            rng.choice([None, 0, 1, 2, 3, -4])
            if rng.random() < 0.03
            else row["user_id"] % 4
        )
    messages = [generate_event() for _ in range(1500)]
    for row in messages:
        row["receiver_id"] = rng.choice(
            [None, row["user_id"], 1000, row["user_id"] ^ 1, rng.choice(user_ids)]
        )
    feed, messages = add_duplicates(feed), add_duplicates(messages)
    export_only_rows = [
        {**row, "ts": row["ts"] + timedelta(days=rng.randrange(3)), "post_id": 99}
        for row in feed[-40:]
    ]
    return {
        "feed_actions": feed,
        "message_actions": messages,
        "feed_export": _build_export_lines(
            feed[-60:] + export_only_rows + export_only_rows[:9],
            schemas.FEED_EVENT,
            rng,
        ),
        "message_export": _build_export_lines(
            messages[-80:], schemas.MESSAGE_EVENT, rng
        ),
        "cube_history": [
            cube_row(
                f"2022-06-{day:02d}",
                dimension,
                rng.choice(["25", "25.0", "-1.0", "2.50", "iOS"]),
                *counters,
            )
            for day in range(1, 31, 2)
            for counters in [[rng.randrange(2) for _ in range(6)]]
            for dimension in [
                "os",
                "gender",
                "age",
                *rng.sample(["os", "age", "age", "Age"], day % 3),
            ]
        ],
        "experiments": [
            experiment_row(1, "2022-06-06", "2022-06-12", 2, 3),
            experiment_row(2, "2022-06-13", None, 1, 2),
            experiment_row(3, "2022-06-14", "2022-06-14", 3, 3),
            experiment_row(4, "2022-05-01", "2022-06-30", 9, 0),
            experiment_row(5, "2022-06-20", "2022-06-10", 0, 1),
            experiment_row(-6, "2022-06-01", None, -4, 0),
            experiment_row(7, "2023-01-01", None, 0, 1),
        ],
    }


def _build_export_lines(
    rows: Sequence[dict], schema: schemas.Schema, rng: random.Random
) -> list[dict]:
    lines = [export_line(row, schema) for row in rows]
    edge_case_values = [
        "",
        r"\N",
        " 1",
        "+1",
        "1.0",
        "-007",
        "2147483648",
        "9223372036854775808",
        "٣",
        "1\r",
        "1\n",
        "time",
    ]
    edge_case_values += [
        "2022-02-30 00:00:00",
        "2022-06-01 24:00:00",
        "2022-6-1 0:00:00",
        "2022-06-01T00:00:00",
        "a\tb",
    ]
    for field_index in range(len(schema)):
        for value in edge_case_values:
            fields = rng.choice(lines[: len(rows)]).split("\t")
            lines.append(
                "\t".join([*fields[:field_index], value, *fields[field_index + 1 :]])
            )
    lines += [None, "", "\t", "time", "export stopped"]
    return [
        {"line_id": 3 * line_index - 10, "line": line}
        for line_index, line in enumerate(lines)
    ]
