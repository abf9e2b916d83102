"""Test queries on a small synthetic league against hand-computed results. 6 July 2026 is a Monday."""

from datetime import date, datetime

import pytest

from pennant.plans.audit import queries as audit
from pennant.plans.dimension import queries as dimension
from pennant.plans.ingest import queries as ingest
from pennant.plans.quality import queries as quality
from pennant.plans.report import queries as report
from pennant.plans.trends import queries as trends
from tests.awkward import write_dataset
from tests.builders import (
    make_history_row,
    july_hour,
    july,
    make_snapshot_name,
    make_payload,
    build_raw_rows,
)
from tests.compare import collect_sorted_rows

JUNE_29 = date(2026, 6, 29)
JUNE_30 = date(2026, 6, 30)
THIRTY_TEAMS = [
    (f"Team {number:02d}", 1.0 + number, 40.0 - number) for number in range(30)
]

# 2 and 7 July were loaded in the same batch, and the Ants' 7 July row was loaded twice. 3 to 6 July are missing.
HISTORY = [
    make_history_row(
        "Ants", 3, 1, snapshot_date=JUNE_30, ingested_at=datetime(2026, 6, 30, 6)
    ),
    make_history_row(
        "Bees", 1, 3, snapshot_date=JUNE_30, ingested_at=datetime(2026, 6, 30, 6)
    ),
    make_history_row("Ants", 3, 2, 1, ingested_at=july_hour(0)),
    make_history_row("Bees", 3, 3, 1, ingested_at=july_hour(0)),
    make_history_row("Ants", 4, 4, 2, ingested_at=july_hour(150)),
    make_history_row("Bees", 5, 3, 2, ingested_at=july_hour(150)),
    make_history_row("Ants", 4, 12, 7, ingested_at=july_hour(146)),
    make_history_row("Ants", 4, 12, 7, ingested_at=july_hour(150)),
    make_history_row("Bees", 12, 4, 7, ingested_at=july_hour(150)),
]
STORED_SNAPSHOTS = {
    2: [("Ants", 4, 4), ("Bees", 6, 3)],
    3: THIRTY_TEAMS,
    5: THIRTY_TEAMS[1:],
}
PAYLOADS = [
    make_payload(1, THIRTY_TEAMS, day=4),
    make_payload(2, [("Team 00", 31.0, 40.0), *THIRTY_TEAMS[1:]], day=4),
]
SELECTIONS = [
    {"date_to": july(1)},
    {"date_to": july(1), "teams": ["Ants"], "inverted": True},
    {"pct_high": 0.5, "teams": ["Ants", "Nobody", None]},
    {"teams": [None]},
]


@pytest.fixture(scope="module")
def league(tmp_path_factory) -> str:
    status_by_day = {2: "FAIL", 3: "FAIL", 5: "PASS"}
    return write_dataset(
        tmp_path_factory.mktemp("league"),
        standings_history=HISTORY,
        standings_payloads=PAYLOADS,
        snapshot_catalog=[
            {"feed_id": 1, "table_name": make_snapshot_name(day)}
            for day in STORED_SNAPSHOTS
        ],
        raw_snapshots=[
            row
            for day, records in STORED_SNAPSHOTS.items()
            for row in build_raw_rows(make_snapshot_name(day), records)
        ],
        validation_log=[
            {"feed_id": 1, "snapshot_name": make_snapshot_name(day), "status": status}
            for day, status in status_by_day.items()
        ],
        team_codes=[
            {"feed_id": 1, "team": "Ants", "code": "a"},
            {"feed_id": 1, "team": "Beez", "code": "A"},
        ],
        report_selections=[
            {"selection_id": selection_id, "league_id": 1, "inverted": False, **filters}
            for selection_id, filters in enumerate(SELECTIONS)
        ],
    )


EXPECTED_RESULTS = {
    trends.weekly_standings: (
        "team week_start snapshot_date league_rank rank_gain",
        [
            ("Ants", JUNE_29, july(2), 2, None),
            ("Ants", july(6), july(7), 2, 0),
            ("Bees", JUNE_29, july(2), 1, None),
            ("Bees", july(6), july(7), 1, 0),
        ],
    ),
    trends.lead_spells: (
        "team first_date last_date dates_led dates_alone",
        [("Ants", JUNE_30, july(1), 2, 1), ("Bees", july(1), july(7), 3, 2)],
    ),
    trends.rolling_form: (
        "base_date team wins_gained losses_gained form_pct",
        [(None, "Ants", None, None, None)] * 3
        + [(None, "Bees", None, None, None)] * 3
        + [(JUNE_30, "Ants", 1.0, 11.0, 1 / 12), (JUNE_30, "Bees", 11.0, 1.0, 11 / 12)],
    ),
    trends.elimination_numbers: (
        "team games_left elimination_number",
        [("Ants", 146, 139), ("Bees", 146, None)],
    ),
    report.standings_as_of: (
        "as_of team snapshot_date wins",
        [(july(1), "Ants", JUNE_30, 3.0), (july(1), "Bees", JUNE_30, 1.0)],
    ),
    report.latest_standings_scatter: (
        "team wins losses win_pct colour",
        [("Ants", 12.0, 28.0, 1.0, "#7A272E"), ("Bees", 17.0, 7.0, 1.375, "#D64550")],
    ),
    report.single_date_scatter: (
        "team wins losses win_pct colour",
        [("Ants", 4.0, 12.0, 0.25, "#118DFF"), ("Bees", 12.0, 4.0, 0.75, "#D64550")],
    ),
    report.selection_cards: (
        "selection_id team_count latest_date most_wins most_wins_losses most_wins_team most_losses_team",
        [
            (0, 2, july(1), 3.0, 3.0, "Ants", "Bees"),
            (1, 1, july(1), 3.0, 3.0, "Bees", "Bees"),
            (2, 1, july(7), 4.0, 12.0, "Ants", "Ants"),
            (3, 0, None, None, None, None, None),
        ],
    ),
    report.landed_page_preview: (
        "latest_date latest_team_count most_wins most_wins_team most_losses",
        [(july(4), 30, 31.0, "Team 00", 40.0)],
    ),
    audit.load_delay_profile: (
        "load_count median_hours p95_hours backfill_count",
        [(4, 2.0, 126.0, 1)],
    ),
    audit.raw_history_reconciliation: (
        "snapshot_date raw_rows history_rows only_raw only_history in_sync misdated_rows",
        [(july(2), 2, 2, 1, 1, False, 2)],
    ),
    audit.backfill_plan: (
        "snapshot_date action",
        [
            (july(3), "load"),
            (july(4), "ingest"),
            (july(5), "repair"),
            (july(6), "request"),
        ],
    ),
    ingest.payload_revisions: (
        "team change_type first_payload_id last_payload_id wins_change losses_change",
        [("Team 00", "changed", 1, 2, 30.0, 0.0)],
    ),
    quality.outdated_verdicts: (
        "snapshot_name finding",
        [(make_snapshot_name(3), "repaired"), (make_snapshot_name(5), "spoiled")],
    ),
    dimension.code_mapping_faults: (
        "team fault",
        [("Ants", "shared_code"), ("Beez", "shared_code"), ("Beez", "unused_name")],
    ),
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, league, query):
    columns, expected = EXPECTED_RESULTS[query]
    assert collect_sorted_rows(query(spark, league), *columns.split()) == expected
