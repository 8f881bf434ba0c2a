"""Generate copies of the sample tables with dirty values injected. All corruption here is synthetic."""

from __future__ import annotations

import json
import random
from pathlib import Path

from recordmill.sources import raw_tables
from recordmill.sources.deliveries import RawTable
from tests.support import add_rows, read_sample_rows

# Each entry is (dataset, non-nullable columns, whether duplicate rows are allowed).
TABLE_CONTRACTS: list[tuple[RawTable, set[str], bool]] = [
    (raw_tables.BOND_TRADES, {"source_file", "line_no"}, False),
    (raw_tables.COLLISIONS, set(), True),
    (raw_tables.COMPLAINTS, set(), True),
    (raw_tables.INSPECTIONS, {"camis"}, True),
    (raw_tables.MAP_SHAPES, {"shape_id", "layer", "geo_code"}, False),
    (
        raw_tables.GAME_PLAYS,
        {
            "game_id",
            "action_number",
            "league_id",
            "season",
            "game_date",
            "matchup",
            "period_no",
        },
        True,
    ),
    (raw_tables.BIKE_TRIPS, {"source_file"}, True),
    (raw_tables.WEATHER_REPORTS, {"station", "source_file", "line_no"}, False),
    (raw_tables.FARE_MARKETS, {"mkt_id", "itin_id", "source_file"}, True),
    (raw_tables.TASK_BATCHES, {"group_id", "first_seen"}, False),
    (raw_tables.TASK_OBSERVATIONS, {"group_id", "observation_time"}, True),
    (raw_tables.LANDED_FILES, {"file_path", "feed", "landed_at", "file_text"}, False),
]

_DIRTY_STRINGS = [
    "",
    " ",
    "nan",
    "Infinity",
    "1e400",
    "1,204",
    "+5",
    "-3",
    "007",
    "1.",
    ".5",
    "2e1",
    "1d",
    "0x1F",
    "NULL",
    "\\N",
]
_DIRTY_STRINGS += [
    "9" * 20,
    "2147483647",
    "02/30/2023",
    "2021-02-29",
    "2020/01-05",
    "24:00:00",
    "٣",
    "É🚲",
    'say "hi"',
    "a,b",
]
_DIRTY_VALUES_BY_TYPE = {
    "double": [float("nan"), float("inf"), float("-inf"), 0.0, -1.5],
    "int": [0, -1],
    "bigint": [0, -7],
}
_DIRTY_JSON_VALUES = [None, "7", 7, 2.5, True, [], {}, [1], 2**40]


def write_dirty_tables(
    data_dir: Path, scale: str, seed: int = 0, rate: float = 0.01
) -> str:
    rng = random.Random(seed)
    for dataset, required_columns, allows_duplicates in TABLE_CONTRACTS:
        rows = read_sample_rows(dataset, scale)
        for row in rows:
            if dataset is raw_tables.GAME_PLAYS:
                # Duplicate plays are always exact copies, so seed by row to corrupt them identically.
                rng.seed(f"{seed} {row}")
            for name, data_type in dataset.columns.items():
                if name not in required_columns and rng.random() < rate:
                    row[name] = _corrupt_value(rng, row[name], data_type)
            if dataset is raw_tables.LANDED_FILES and row["file_text"]:
                row["file_text"] = _corrupt_file(
                    rng, row["file_path"], row["file_text"], rate
                )
        rows += rng.sample(rows, len(rows) // 50) if allows_duplicates else []
        rng.shuffle(rows)
        add_rows(data_dir, dataset, rows[::2])
        add_rows(data_dir, dataset, rows[1::2])
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for dataset, _, _ in TABLE_CONTRACTS:
        add_rows(data_dir, dataset, [])
    return str(data_dir)


def _corrupt_value(rng: random.Random, value: object, data_type: str) -> object:
    if data_type != "string":
        return rng.choice([None, *_DIRTY_VALUES_BY_TYPE.get(data_type, [])])
    if value is None or "POLYGON" in value or rng.random() < 0.5:
        return rng.choice([None, None, None, *_DIRTY_STRINGS])
    return rng.choice(
        [
            f"  {value} ",
            f"\t{value}",
            f"{value}\n",
            value[:-1],
            value.lower(),
            f"{value}.0",
        ]
    )


def _corrupt_file(rng: random.Random, path: str, text: str, rate: float) -> str | None:
    if rng.random() < 2 * rate:
        return rng.choice([None, "", text[: len(text) // 2], text + "}"])
    if (
        path.endswith(".json")
        and text.endswith("}")
        and text.count("{") == text.count("}")
    ):
        return json.dumps(
            _corrupt_json(rng, json.loads(text), 2 * rate),
            ensure_ascii=rng.random() < 0.5,
        )
    if not path.endswith((".csv", ".tsv")):
        return text
    separator = "\t" if path.endswith(".tsv") else ","
    lines = text.splitlines()
    for line_idx, line in enumerate(lines):
        if rng.random() < 10 * rate and '"' not in line:
            fields = line.split(separator)
            field_idx = rng.randrange(len(fields))
            quoted = (
                '"'
                + rng.choice([fields[field_idx], *_DIRTY_STRINGS]).replace('"', '""')
                + '"'
            )
            fields[field_idx : field_idx + 1] = rng.choice(
                [[], [""], ["", ""], [quoted], [f" {fields[field_idx]} "]]
            )
            lines[line_idx] = separator.join(fields) if rng.random() < 0.9 else ""
    return rng.choice(["\n", "\r\n"]).join(lines + rng.choice([[], [""]]))


def _corrupt_json(rng: random.Random, value: object, rate: float) -> object:
    if rng.random() < rate:
        return rng.choice(_DIRTY_JSON_VALUES)
    if isinstance(value, dict):
        return {key: _corrupt_json(rng, child, rate) for key, child in value.items()}
    return (
        [_corrupt_json(rng, item, rate) for item in value]
        if isinstance(value, list)
        else value
    )
