"""A small edge-case dataset that conforms to the schemas. All data is synthetic and deliberately corrupted.

Values are sampled from small sets so that ties, duplicates and boundary cases are common.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pennant.schemas import INPUT_TABLES
from tests.builders import STORED_COLUMNS, make_document, make_entry

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_TEAM_NAMES = [
    "",
    " ",
    "Ants",
    "ants",
    "Ants ",
    "Änts",
    'O\'Hare "Nine"',
    "灯台",
    "～",
    "🔥",
]
TEAM_NAMES = EDGE_CASE_TEAM_NAMES + [f"Team {number}" for number in range(20)]

DAYS = [date(2026, 4, 28), date(2026, 5, 1), date(2026, 5, 31)] + [
    date(2026, 6, day) for day in (11, 12, 13, 14, 15, 19, 20, 22, 30)
]
EDGE_CASE_TABLE_NAMES = [
    "raw_snapshot_",
    "raw_snapshot_backup",
    "raw_snapshot_20260631",
    "raw_snapshot_2026061",
    "raw_snapshot_copy_20260612",
    "raw_snapshot_20260612\n",
    "raw_snapshot_２０２６０６１２",
    "RAW_SNAPSHOT_20260612",
    "rawxsnapshot_20260612",
    "raw_snapshot_a/b=c%",
]

_ENDPOINTS = {
    feed_id: page and f"https://standings.test/{page}"
    for feed_id, page in enumerate(["d", *"aabc", None])
}


def write_dataset(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name, ddl in INPUT_TABLES.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[type_name])
            for column, type_name in map(str.split, ddl.split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    catalog, raw, log = _generate_snapshots(rng)
    feeds, codes, responses = _generate_logos(rng)
    payloads = _generate_payloads(rng)
    return write_dataset(
        output_dir,
        feeds=feeds,
        standings_payloads=payloads,
        snapshot_catalog=catalog,
        raw_snapshots=raw,
        validation_log=log,
        standings_history=_generate_history(rng),
        team_codes=codes,
        logo_responses=responses,
        report_selections=_generate_selections(rng),
        feed_endpoints=[
            {"feed_id": feed_id, "standings_url": url}
            for feed_id, url in _ENDPOINTS.items()
        ],
        standings_responses=[_payload_to_response(rng, row) for row in payloads],
    )


def _payload_to_response(rng: random.Random, payload: dict) -> dict:
    return {
        "response_id": payload["payload_id"],
        "url": f"https://standings.test/{rng.choice('abcd')}",
        "fetched_at": datetime(2026, 8, 9)
        + timedelta(hours=rng.choice([5, 6, 6.5, 18, 29, 30, 30.5])),
        "http_status": payload["http_status"],
        "body": payload["payload"],
    }


def _generate_measures(rng: random.Random) -> dict:
    wins, losses = rng.choices(
        [-1.0, 0.0, 1.0, 2.0, 2.5, 9.0], weights=[1, 1, 6, 6, 1, 1], k=2
    )
    return {
        "wins": wins,
        "losses": losses,
        "win_pct": rng.choice([-0.25, 0.4995, 0.5, 0.5, 0.75, 60.0]),
    }


def _generate_history(rng: random.Random) -> list[dict]:
    # 02:30 on 8 March falls in New York's daylight saving time gap.
    timestamps = [
        datetime(2026, *parts) for parts in [(3, 8, 2, 30), (5, 1), (6, 12), (8, 10, 6)]
    ]
    rows = []
    for feed_id in (1, 2, 3, 4, 7):
        teams, records = rng.sample(EDGE_CASE_TEAM_NAMES, 4), {}
        for day in [None, *sorted(rng.sample(DAYS, 9))]:
            if not records or rng.random() < 0.75:
                if rng.random() < 0.5:
                    teams[0] = rng.choice([*EDGE_CASE_TEAM_NAMES, "Aunts", "TEAM 1"])
                records = {team: _generate_measures(rng) for team in teams}
            for team, measures in records.items():
                for copy_index in range(rng.choice([1, 1, 1, 2, 3])):
                    key = {
                        "feed_id": feed_id,
                        "league_id": rng.choice([1, 1, feed_id]),
                        "team": team,
                    }
                    metadata = {
                        "season": rng.choice([None, 2025, 2026]),
                        "ingested_at": rng.choice(timestamps),
                    }
                    values = (
                        _generate_measures(rng)
                        if copy_index == 2 and feed_id != 2
                        else measures
                    )
                    rows.append({**key, **values, **metadata, "snapshot_date": day})
    undated_row = {
        **rows[0],
        "feed_id": 8,
        "league_id": 8,
        "ingested_at": datetime(2027, 1, 1),
    }
    rows += [
        undated_row,
        {**undated_row, "feed_id": 9, "league_id": 9, "snapshot_date": DAYS[0]},
    ]
    return rows + [rows[-3]] * (len(rows) // 2)


def _generate_snapshots(
    rng: random.Random,
) -> tuple[list[dict], list[dict], list[dict]]:
    column_layouts = [
        STORED_COLUMNS[::-1],
        [*STORED_COLUMNS, None, "team"],
        ["wins", "tied_games", "Team"],
        [],
    ]
    catalog, raw, log = [], [], []
    for feed_id in range(1, 7):
        is_valid = feed_id <= 3
        names = [f"raw_snapshot_{day:%Y%m%d}" for day in rng.sample(DAYS, 6)]
        for name in names + ([] if is_valid else rng.sample(EDGE_CASE_TABLE_NAMES, 7)):
            key = {"feed_id": feed_id, "snapshot_name": name}
            metadata = {
                "snapshot_date": rng.choice([None, *DAYS]),
                "season": rng.choice([None, 2026]),
            }
            rows = [
                {
                    **key,
                    **metadata,
                    **_generate_measures(rng),
                    "league_id": 1,
                    "team": team,
                }
                for team in TEAM_NAMES
            ]
            rows[0] |= {"win_pct": rng.choice([0.5, float("nan")]), "tied_games": 1.0}
            raw += rows if is_valid else _corrupt_rows(rng, rows)
            if rng.random() < 0.9:
                columns = rng.choice(
                    column_layouts[:2] if feed_id <= 4 else column_layouts
                )
                catalog.append(
                    {"feed_id": feed_id, "table_name": name, "column_names": columns}
                )
            for status in rng.choice(
                [[], [], [], ["PASS"], ["FAIL"], ["FAIL", "PASS", "PASS"]]
            ):
                validated_at = rng.choice(
                    [None, datetime(2026, 7, 1), datetime(2026, 8, 10, 6)]
                )
                counts = {"total_rows": 30, "distinct_teams": 29, "null_issues": 1}
                log.append(
                    {**key, **counts, "status": status, "validated_at": validated_at}
                )
    catalog.append({"feed_id": 10, "table_name": "standings_fact", "column_names": []})
    return catalog, raw, [*log, {**log[0], "feed_id": 11}]


def _corrupt_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    first, second, *rest = rows
    return rng.choice(
        [
            rows,
            [],
            rest,
            rows + rows,
            [first, first, *rest],
            [{**first, "team": None}, second, *rest],
            [
                {**first, "team": None},
                {**second, "team": None, "wins": None, "win_pct": None},
                *rest,
            ],
            [{**first, "losses": None}, {**second, "wins": float("nan")}, *rest],
        ]
    )


def _generate_payloads(rng: random.Random) -> list[dict]:
    edge_case_stats = [
        {"name": "wins", "value": None, "displayValue": "3"},
        {"name": "wins", "displayValue": "7"},
        {"name": "wins", "value": "6d"},
        {"name": "wins", "value": True},
        {"name": "losses", "value": "2"},
        {"name": "losses", "value": 0},
        {"name": "losses", "value": 1e21},
        {"name": "winPercent", "displayValue": ".617"},
        {"name": "winPercent", "value": "NaN"},
        {"name": "winPercent", "value": 61.7},
        {"name": "Wins", "value": {"total": 1}},
        {"name": None, "value": 1},
        {"name": "streak"},
        None,
    ]
    edge_case_entries = [
        None,
        {},
        {"team": None, "stats": []},
        make_entry("Ants", 1, 1),
        make_entry(None, 1, 1),
    ]
    invalid_payloads = [
        None,
        "",
        " ",
        "{}",
        "[]",
        "null",
        "7",
        "<html>é</html>",
        '{"children":[null,{}]}',
    ]
    rows = []
    for payload_id in rng.sample(range(1000), 90):
        entries = [
            make_entry(team, rng.choice([1, 1, 2]), 1)
            for team in rng.sample([*TEAM_NAMES, "Spare"], 30)
        ]
        entries[0]["stats"] += rng.sample(edge_case_stats, rng.choice([0, 1, 1, 2]))
        entries += rng.sample(edge_case_entries, rng.choice([0, 0, 0, 0, 2]))
        text = make_document(entries[:7], [], entries[7:])
        rows.append(
            {
                "payload_id": payload_id,
                "league_id": rng.choice([1, 2]),
                "feed_id": rng.choice([1, 1, 1, 2, 4, 12, 100 + payload_id % 7]),
                "snapshot_date": rng.choice(DAYS[4:8]),
                "landed_at": datetime(2026, 6, 12)
                + timedelta(hours=rng.choice([0, 0.5, 36.5, 72.5, 110])),
                "http_status": rng.choice([200] * 10 + [None, 203]),
                "payload": rng.choice(
                    [text] * 8
                    + [text[:-1], text + "}", *rng.sample(invalid_payloads, 2)]
                ),
            }
        )
    return rows


def _generate_logos(rng: random.Random) -> tuple[list[dict], list[dict], list[dict]]:
    whitespace = " \x1c\N{NO-BREAK SPACE}\n"
    bodies = [
        "",
        whitespace,
        '<g fill="#fff"/>',
        "a+b*c~d%7E (é)\N{ZERO WIDTH SPACE}🔥",
        "x" * 32742,
    ]
    feeds = [
        {"feed_id": n, "league_id": n % 2, "logo_base": f"https://logos.test/{n}"}
        for n in range(1, 7)
    ]
    codes, responses = [], []
    for feed_id, team_count in {1: 30, 2: 30, 3: 30, 4: 29, 5: 30, 13: 30}.items():
        for index, team in enumerate(TEAM_NAMES[:team_count]):
            code = rng.choice(["ab", "AB", "é"]) if index < 4 else f"c{index}"
            codes.append({"feed_id": feed_id, "team": team, "code": code})
            for variant in ("light", "dark"):
                url = f"https://logos.test/{feed_id}/{variant}/{code}_{variant[0]}.svg"
                attempts = [
                    (500, "Try again"),
                    (rng.choice([200, 399]), rng.choice(bodies)),
                ]
                if feed_id in (3, 4) and rng.random() < 0.3:
                    last_attempt = rng.choice(
                        [(None, "late"), (400, "no"), (200, None), (200, "x" * 32743)]
                    )
                    attempts = rng.choice(
                        [[], [*attempts, last_attempt], [*attempts, last_attempt]]
                    )
                responses += [
                    {"url": url, "http_status": status, "body": body}
                    for status, body in attempts
                ]
    response_rows = [
        {**row, "response_id": n, "fetched_at": datetime(2026, 7, 1)}
        for n, row in enumerate(responses)
    ]
    return feeds, codes, response_rows


def _generate_selections(rng: random.Random) -> list[dict]:
    team_filters = [None, [], [None], ["Ants", "Ants", None], ["", "🔥", "Nobody"]]
    selections = [
        {
            "league_id": rng.choice([1, 1, 1, 2, 8, 99]),
            "date_from": rng.choice([None, None, DAYS[4], DAYS[8]]),
            "date_to": rng.choice([None, None, DAYS[4], DAYS[9]]),
            "pct_low": rng.choice([None, None, 0.5, 0.75]),
            "pct_high": rng.choice([None, None, 0.5]),
            "teams": rng.choice(team_filters),
            "inverted": rng.random() < 0.5,
        }
        for _ in range(30)
    ]
    return [
        {**selection, "selection_id": n}
        for n, selection in enumerate(selections + selections[:10])
    ]
