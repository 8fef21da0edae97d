"""Synthetic league data for tests: one hand-calculated play, plus variants that each cover one edge case."""

import csv
import io
import shutil
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hashmark import RawTables
from hashmark.sources.delivery import FileDelivery
from hashmark.sources.specs import TableSpec
from tests.support import get_data_dir, table

Rows = list[dict]
League = dict[str, Rows]
Files = dict[str, tuple[str, list[str]]]

KICKOFF = datetime(2024, 3, 10, 2, 29, 57)
PASS_TAGS = {
    10: "ball_snap",
    34: None,
    35: "pass_forward",
    44: "pass_arrived",
    45: "pass_outcome_caught",
}
RUN_TAGS = {10: "ball_snap", 34: None, 35: "handoff", 44: "first_contact", 45: "tackle"}

# Maps player ID to position, team, and coordinates at the snap, throw and arrival. The ball has no ID.
PLAYER_SPECS = {
    1: ("QB", "home", (38, 25), (35, 25), (35, 25)),
    2: ("WR", "home", (39, 35), (44, 30), (47, 31)),
    3: ("WR", "home", (39, 10), (48, 10), (52, 10)),
    4: ("TE", "home", (37, 20), (44, 20), (46, 20)),
    5: ("CB", "away", (45, 35), (47, 32), (50, 34)),
    6: ("SS", "away", (52, 25), (51, 27), (47, 27)),
    7: ("DE", "away", (41, 25), (36, 25), (36, 25)),
    None: (None, "ball", (40, 25), (35, 25), (47, 30)),
}
SPEEDS_BY_PLAYER_FRAME = {(1, 34): 2.0, (1, 35): 2.0, (2, 34): 4.8, (2, 35): 5.0}


def make_tracking_rows(
    play_id: int = 1, game_id: int = 1, tags: Mapping[int, str | None] = PASS_TAGS
) -> Rows:
    rows = []
    for nfl_id, (_, team, *points) in PLAYER_SPECS.items():
        for (frame, event), (x, y) in zip(
            tags.items(), [points[0], points[1], points[1], points[2], points[2]]
        ):
            rows.append(
                {
                    "game_id": game_id,
                    "play_id": play_id,
                    "frame_id": frame,
                    "time": KICKOFF
                    + timedelta(minutes=play_id - 1, milliseconds=100 * frame),
                    "nfl_id": nfl_id,
                    "display_name": f"Player {nfl_id}" if nfl_id else "football",
                    "jersey_number": f"{nfl_id}.0" if nfl_id else None,
                    "team": team,
                    "event": event,
                    "x": float(x),
                    "y": float(y),
                    "speed": SPEEDS_BY_PLAYER_FRAME.get((nfl_id, frame), 0.0),
                    "distance": 0.25,
                    "direction": 270.0,
                }
            )
    return rows


def make_play(play_id: int = 1, game_id: int = 1, **overrides: object) -> dict:
    return {
        "game_id": game_id,
        "play_id": play_id,
        "quarter": 2,
        "game_clock": "07:30:00",
        "down": 1,
        "possession_team": "AAA",
        "yardline_side": "AAA",
        "yardline_number": 30.0,
        "personnel_offense": "1 RB, 1 TE, 3 WR",
        "is_penalty": False,
        "pass_length": 7.0,
        "pass_result": "C",
        "play_result": 9,
        **overrides,
    }


def update_rows(rows: Rows, where: Mapping[str, object], **updates: object) -> Rows:
    """Return all rows, with `updates` applied to those that match `where`."""
    return [row | updates if where.items() <= row.items() else row for row in rows]


def filter_rows(rows: Rows, **where: object) -> Rows:
    return [row for row in rows if where.items() <= row.items()]


def exclude_rows(rows: Rows, **where: object) -> Rows:
    return [row for row in rows if not where.items() <= row.items()]


def make_single_play_league() -> League:
    return {
        "games": [
            {
                "game_id": 1,
                "season": "2023",
                "home_team_abbr": "AAA",
                "home_score": 20,
                "visitor_score": 17,
            }
        ],
        "players": [
            {"nfl_id": nfl_id, "position_abbr": spec[0], "height": "6'02\""}
            for nfl_id, spec in PLAYER_SPECS.items()
            if nfl_id
        ],
        "plays": [make_play()],
        "tracking": make_tracking_rows(),
        "play_by_play": [{"game_id": 1, "play_id": 1, "epa": 0.5, "home_wp": 0.5}],
    }


def make_edge_case_league() -> League:
    league = make_single_play_league()
    league["games"] += [
        {"game_id": 2, "home_team_abbr": "AAA", "home_score": 3, "visitor_score": 3},
        {"game_id": 3},
    ]
    league["players"] += [
        {"nfl_id": 2, "position_abbr": "RB", "height": "6-3", "weight": 200},
        {"nfl_id": 7, "position_abbr": "de ", "height": "6'2\""},
        {"nfl_id": 8, "position_abbr": "QB", "height": "6 ft 2"},
        {"nfl_id": 9},
    ]

    def add_play(
        transform: Callable[[Rows], Rows] = list,
        game_id=1,
        tags=PASS_TAGS,
        epa=True,
        **overrides: object,
    ) -> None:
        play_id = league["plays"][-1]["play_id"] + 1
        league["plays"].append(
            make_play(
                play_id, game_id, **{"yardline_number": float(play_id), **overrides}
            )
        )
        league["tracking"] += transform(make_tracking_rows(play_id, game_id, tags))
        metrics = {
            "epa": play_id / 7 - 1,
            "comp_air_epa": play_id % 3 / 2,
            "home_wp": play_id % 5 / 4,
        }
        league["play_by_play"] += [
            {"game_id": game_id, "play_id": play_id, **metrics}
        ] * (2 if epa else 0)

    def mirror_play(rows: Rows) -> Rows:
        flipped = [row | {"x": 120 - row["x"], "direction": 90.0} for row in rows]
        return update_rows(
            update_rows(flipped, {"nfl_id": 2}, direction=180.0),
            {"nfl_id": 6},
            direction=350.0,
        )

    def add_dirty_rows(rows: Rows) -> Rows:
        throw_rows = filter_rows(rows, frame_id=35)
        conflicting = update_rows(throw_rows, {}, speed=1.5, y=24.0, team="HOME")
        missing_name = update_rows(
            filter_rows(rows, nfl_id=5), {}, display_name=None, x=1.0
        )
        missing_id = update_rows(filter_rows(rows, nfl_id=2), {}, nfl_id=None)
        ball_with_id = update_rows(
            filter_rows(rows, team="ball"), {}, nfl_id=3, speed=9.0
        )
        return (
            rows + throw_rows + conflicting + missing_name + missing_id + ball_with_id
        )

    def add_second_outcome(rows: Rows) -> Rows:
        return rows + update_rows(
            filter_rows(rows, frame_id=45),
            {},
            frame_id=60,
            x=46.0,
            event="pass_outcome_touchdown",
        )

    def make_hulls_degenerate(rows: Rows) -> Rows:
        collinear_at_throw = update_rows(rows, {"nfl_id": 3, "frame_id": 35}, x=44.0)
        return update_rows(collinear_at_throw, {"nfl_id": 4, "frame_id": 44}, y=None)

    def widen_frame_gaps(rows: Rows) -> Rows:
        return [
            row
            | {"frame_id": {10: -3, 34: 63, 35: 64, 44: 200, 45: 9000}[row["frame_id"]]}
            for row in rows
        ]

    add_play(mirror_play, game_id=2, pass_result="I")
    add_play(add_dirty_rows)
    add_play(widen_frame_gaps, quarter=5, game_clock="7:30", yardline_side=None)
    add_play(
        lambda rows: update_rows(rows, {"nfl_id": 4, "frame_id": 45}, x=47.0, y=28.996),
        pass_result="IN",
    )
    add_play(add_second_outcome)
    add_play(
        lambda rows: rows
        + update_rows(
            filter_rows(rows, nfl_id=7),
            {},
            nfl_id=8,
            direction=10.0,
            jersey_number="8a",
        )
    )
    add_play(make_hulls_degenerate)
    add_play(
        lambda rows: update_rows(
            update_rows(rows, {"team": "ball", "frame_id": 45}, x=None),
            {"nfl_id": 1},
            speed=None,
        )
    )
    add_play(
        lambda rows: update_rows(
            rows, {"nfl_id": 2, "frame_id": 34}, event="pass_forward"
        ),
        pass_result="I",
    )
    add_play(
        lambda rows: exclude_rows(exclude_rows(rows, team="away"), nfl_id=3),
        pass_length=-2.0,
    )
    add_play(lambda rows: exclude_rows(rows, nfl_id=1), yardline_number=None)
    add_play(lambda rows: exclude_rows(rows, team="ball", frame_id=35))
    add_play(lambda rows: update_rows(rows, {"frame_id": 35}, event="Pass_Forward"))
    add_play(
        lambda rows: [
            row | {"nfl_id": row["nfl_id"] and row["nfl_id"] + 2**40} for row in rows
        ]
    )
    add_play(lambda rows: [])
    add_play(epa=False, down=2)
    add_play(personnel_offense="6 OL, 1 RB")
    add_play(possession_team="BBB", personnel_offense=None)
    add_play(is_penalty=None)
    add_play(game_id=3)
    add_play(game_id=4)
    add_play(add_dirty_rows, tags=RUN_TAGS, pass_result=None, pass_length=None)
    add_play(tags=RUN_TAGS, pass_result=None, pass_length=None, possession_team=None)
    add_play(tags=RUN_TAGS | {45: "touchdown"}, pass_result=None, pass_length=None)
    league["plays"] += [
        make_play(3, pass_result="I", down=3),
        make_play(3, pass_result="S", is_penalty=True),
        make_play(1),
    ]
    return league


def create_raw_tables(spark: SparkSession, league: League) -> RawTables:
    return RawTables(
        **{name: table(spark, name, rows) for name, rows in league.items()}
    )


def build_csv_files(league: League, specs: Mapping[str, TableSpec]) -> Files:
    """Return a mapping of file name to (table name, lines).

    Each table is split into a standard CSV file and a fully quoted one with reordered columns and an extra column.
    """
    files = {}
    for name, rows in league.items():
        fields = specs[name].fields
        layouts = {
            f"{name}_a.csv": (rows[::2], fields, [], csv.QUOTE_MINIMAL, ""),
            f"week 2/{name} [b]+50%.csv": (
                rows[1::2],
                fields[::-1],
                ["export.batch"],
                csv.QUOTE_ALL,
                "NA",
            ),
        }
        for file_name, (
            file_rows,
            file_fields,
            extra,
            quoting,
            null_value,
        ) in layouts.items():
            buffer = io.StringIO()
            writer = csv.writer(buffer, quoting=quoting)
            writer.writerow(extra + [field.csv_header for field in file_fields])
            writer.writerows(
                extra
                + [
                    null_value if row.get(f.name) is None else row[f.name]
                    for f in file_fields
                ]
                for row in file_rows
            )
            files[file_name] = (name, buffer.getvalue().splitlines())
    return files


def write_delivery(
    spark: SparkSession, folder: Path, files: Files, specs: Mapping[str, TableSpec]
) -> FileDelivery:
    """Write the files under `folder` with CRLF line endings and return them as a `FileDelivery`."""
    for name, (_, lines) in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("".join(f"{line}\r\n" for line in lines))
    return FileDelivery(
        str(folder), table(spark, "csv_manifest", manifest(files)), specs
    )


def manifest(files: Files) -> Rows:
    return [
        {"file_name": name, "table_name": table_name}
        for name, (table_name, _) in files.items()
    ]


def write_league_dataset(
    folder: Path, league: League, specs: Mapping[str, TableSpec]
) -> str:
    """Write a league both as Parquet tables and as an archived CSV delivery."""
    for name, rows in league.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(specs[name].schema)),
            folder / f"{name}.parquet",
        )
    # These lines are intentionally malformed.
    files = build_csv_files(league, specs) | {
        "games_again.csv": (
            "games",
            [
                "gameId,homeTeamAbbr,gameId,WindSpeed",
                "2.0,AAA,7,calm",
                "",
                "x,BBB",
                " ",
            ],
        ),
        "players_ragged.csv": (
            "players",
            ["nflId,Weight", "1e2,198.5,surplus", " 101 ,215 lb", "102"],
        ),
        "tracking_short.csv": (
            "tracking",
            ["time,x,gameId,playId", "2024-02-30 10:00:00,1d,1,1"],
        ),
        "plays_without_lines.csv": ("plays", []),
        "weather.csv": ("weather", ["sunny", "TRUE"]),
    }
    line_rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, (_, lines) in (
            files | {"plays_draft.csv": ("plays", ["gameId,playId", "9,9"])}
        ).items()
        for line_no, line in enumerate(lines, start=1)
    ]
    line_rows.append(
        {"file_name": "plays_without_lines.csv", "line_no": 2, "line": "1,2"}
    )
    pq.write_table(pa.Table.from_pylist(line_rows[::-1]), folder / "csv_lines.parquet")
    pq.write_table(
        pa.Table.from_pylist(manifest(files)), folder / "csv_manifest.parquet"
    )
    shutil.copyfile(
        f"{get_data_dir('sf0.001')}/field_specs.parquet", folder / "field_specs.parquet"
    )
    return str(folder)
