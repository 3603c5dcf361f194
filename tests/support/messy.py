"""A small synthetic feed with far more data quality issues than real scoring data.

Values are sampled from short lists, so ties, duplicates and near-duplicates are common. IDs are
sparse across the 64-bit range, and the data is skewed: a third of deliveries share one match ID.
"""

import json
from datetime import datetime, timedelta
from random import Random

from starmart.sources.file_formats import (
    CSV_LAYOUTS,
    REQUIRED_PATHS,
    STADIUMS_PATH,
    CsvLayout,
)

INT32_OVERFLOW = 2**31 + 5
SEASONS = ["2021/22", "2022/23", "2023/24"]
TEAMS = ["Otters", "Herons", "Émus", "Zebras", "ants"]
NAMES = [
    *[
        "AB Ash",
        "ab ash",
        "A.B. Ash",
        "AB Ask",
        "AB As",
        "AZ Yew",
        "Ab Oak",
        " Elm ",
        "#Fir",
    ],
    *["René", "René", "Rene", "\U00020bb7 Li", "Ａ Li", 'O"Neil, J', "Back\\slash"],
    *["Two\nlines", "Two\r\nlines", ".", "N/A"],
]
VENUES = ["Mill Oval", 'The "Pen", Upton', "Øster Park", "Unknown", "Far Field"]
STATES = [
    "Upper Dale",
    " upper\tdale ",
    "Udder",
    "Q",
    "Q ",
    "",
    " ",
    "øster",
    "A B C",
    None,
]
DISMISSALS = [
    *[
        "bowled",
        "caught",
        "lbw",
        "stumped",
        "caught and bowled",
        "hit wicket",
        "run out",
    ],
    *["retired hurt", "obstructing the field", "LBW", "bowled ", "N/A", " "],
]
BAD_DATES = [
    "TBC",
    "2022-02-30",
    "2022-2-3",
    "2022-11-05\n",
    "0000-01-01",
    "31/02/22",
    "5/11/22",
]
FIELDS = [
    *[
        "",
        "1",
        "2",
        "4",
        "6",
        "-3",
        "007",
        "+1",
        " 1",
        "1.5",
        "1.",
        "1e3",
        str(INT32_OVERFLOW),
        "9" * 45,
    ],
    *[
        "2022-11-05",
        "2022-02-30",
        "Otters",
        "Herons",
        "bowled",
        " x ",
        '"a,b"',
        '"a ""b"""',
        '""',
    ],
]


class MessyFeed:
    """Generates the five raw tables as lists of rows from a random seed."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.fixtures = [
            self._fixture(number) for number in [*range(1, 58), -4, 2**40, 2**62]
        ]
        self.tables = {
            "raw_deliveries": self._deliveries(),
            "raw_matches": self._numbered("line_no", self._match_lines()),
            "raw_points": self._numbered(
                "line_no", [self._standing() for _ in range(12)]
            ),
            "raw_stadiums": self._numbered("entry_no", self._stadiums()),
            "upload_files": self._numbered("file_id", self._uploads()),
        }

    def _fixture(self, match_number: int) -> dict:
        season_index = self.random.randrange(3)
        return {
            "number": match_number,
            "season": SEASONS[season_index],
            "start": datetime(2021 + season_index, 12, 10, 9)
            + timedelta(self.random.randrange(40)),
            "teams": self.random.sample(TEAMS, 2),
            "venue": self.random.choice(VENUES),
        }

    def _numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        row_ids = self.random.sample(range(2**34), len(rows))
        return [
            row | {id_column: row_id} for row, row_id in zip(rows, row_ids, strict=True)
        ]

    def _spoil(self, row: dict, error_rate: float = 0.04) -> dict:
        def corrupt(value):
            if isinstance(value, str):
                return self.random.choice([None, "", value.upper(), f"{value} "])
            if isinstance(value, float):
                return self.random.choice([None, -0.5, 0.0, 50.0, 12.3])
            return (
                self.random.choice([None, -1, 0, 11, INT32_OVERFLOW])
                if value is not None
                else None
            )

        return {
            k: corrupt(v) if self.random.random() < error_rate else v
            for k, v in row.items()
        }

    def _ball(self, fixture: dict, innings: int, position: float, bowler: str) -> dict:
        choice = self.random.choice
        rand = self.random.random
        batters = [choice(NAMES), choice(NAMES)]
        extra_type = choice([None] * 12 + ["wides", "noballs", "byes", "legbyes"])
        is_out = rand() < 0.4
        return {
            "match_id": 1 if fixture["number"] % 3 == 0 else fixture["number"],
            "season": fixture["season"],
            "start_date": (
                choice(BAD_DATES) if rand() < 0.05 else f"{fixture['start']:%Y-%m-%d}"
            ),
            "venue": fixture["venue"],
            "innings": innings,
            "ball": position,
            "batting_team": fixture["teams"][1 - innings % 2],
            "bowling_team": fixture["teams"][innings % 2],
            "striker": batters[0],
            "non_striker": batters[1],
            "bowler": bowler,
            "runs_off_bat": 0 if position < 1 else choice([0, 1, 2, 3, 4, 6, 6]),
            "extras": 1 if extra_type else 0,
            "wicket_type": choice(DISMISSALS) if is_out else choice(["", None]),
            "player_dismissed": (
                choice([*batters, choice(NAMES)]) if is_out else choice(["", None])
            ),
        } | ({extra_type: 1.0} if extra_type else {})

    def _deliveries(self) -> list[dict]:
        choice = self.random.choice
        rows = []
        delivery_id = -(2**42)
        for fixture in self.fixtures[3:]:
            sent_at = fixture["start"]
            for innings in choice([[1, 2]] * 6 + [[1], [2], [1, 2, 3, 4]]):
                for over in sorted(
                    self.random.sample([0, 1, 2, 3, 5, 9, 10, 24, 25, 39, 49], 8)
                ):
                    bowler = choice(NAMES[:8])
                    for ball_no in range(choice([5, 6, 6, 6, 7])):
                        delivery_id += choice([1] * 30 + [2**16, 2**40])
                        sent_at += timedelta(
                            seconds=choice([0, 30, 30, 30, 899, 900, 900.000001])
                        )
                        row = self._spoil(
                            self._ball(fixture, innings, over + ball_no / 10, bowler)
                        )
                        rows += self._versions(row, delivery_id, sent_at)
        self.random.shuffle(rows)
        return rows

    def _versions(self, row: dict, delivery_id: int, sent_at: datetime) -> list[dict]:
        original = row | {"delivery_id": delivery_id, "received_at": sent_at}
        late_arrival = {
            "received_at": sent_at + timedelta(self.random.choice([0.01, 3, 30, 400]))
        }
        correction = original | self._spoil(row, 0.3) | late_arrival
        return [
            original,
            *self.random.choice(
                [[]] * 15 + [[original], [original | late_arrival], [correction]]
            ),
        ]

    def _match_lines(self) -> list[dict]:
        choice, rows = self.random.choice, []
        for fixture in self.fixtures:
            for _ in range(choice([0, 1, 1, 1, 1, 2, 2, 3])):
                teams = choice(
                    [fixture["teams"]] * 5 + [[choice(TEAMS), choice(TEAMS)]]
                )
                officials = ("umpire1", "umpire2", "reserve_umpire", "match_referee")
                row = {
                    "season": fixture["season"],
                    "team1": teams[0],
                    "team2": teams[1],
                    "match_date": choice(
                        [f"{fixture['start']:%d/%m/%y}"] * 60 + BAD_DATES
                    ),
                    "match_number": fixture["number"],
                    "venue": fixture["venue"],
                    "city": choice(["Upton", "Millford"]),
                    "toss_winner": choice(teams),
                    "toss_decision": choice(["bat", "field", "Bat"]),
                    "player_of_match": choice(NAMES),
                    "winner": choice([*teams * 5, "", "Nobody"]),
                    "winner_runs": choice([None, 0, 7, 120]),
                    "winner_wickets": choice([None, 3]),
                    "match_type": choice(["Group"] * 5 + ["Semi Final", "Final"]),
                } | {official: choice(NAMES[-4:] + [""]) for official in officials}
                delay = timedelta(hours=choice([-48, 9, 48, 52, 900, 9000]))
                rows.append(
                    self._spoil(row) | {"received_at": fixture["start"] + delay}
                )
        return rows

    def _standing(self) -> dict:
        choice = self.random.choice
        totals = [
            "300/50.0",
            "250/50.0",
            "100/16.4",
            "0/0.0",
            "-",
            "10/1.6",
            "1234567890/1.0",
        ]
        int_columns = (
            "ranking",
            "matches_played",
            "won",
            "lost",
            "tie",
            "no_results",
            "points",
        )
        row = {name: self.random.randrange(5) for name in int_columns} | {
            "team": choice(TEAMS[:-1]),
            "net_run_rate": choice([1.0, 0.0, -1.0, 0.0007]),
            "runs_for": choice(totals),
            "runs_against": choice(totals[:4]),
        }
        return self._spoil(row, 0.12)

    def _stadium(self) -> dict:
        choice = self.random.choice
        row = {
            "venue": choice(VENUES[:-1]),
            "city": "Upton",
            "country": choice(["Erewhon", "Oz"]),
        }
        return self._spoil(row, 0.1) | {"state": choice(STATES)}

    def _stadiums(self) -> list[dict]:
        same_state_rows = [
            {"venue": f"Ground {number}", "state": "Upper Dale"}
            for number in range(101)
        ]
        return [*same_state_rows, *(self._stadium() for _ in range(30))]

    def _csv_text(self, layout: CsvLayout) -> str:
        choice = self.random.choice
        headers = self.random.sample(
            layout.headers, len(layout.headers) - choice([0, 0, 2])
        )
        headers += choice([[], [], ["Remarks", "remarks"], [headers[0]], [" team"]])
        lines = [
            ",".join(choice([name, name.upper(), f'"{name}"']) for name in headers)
        ]
        lines[0] = choice([lines[0]] * 10 + ["", f'"{lines[0]}'])
        for _ in range(choice([0, 5, 30])):
            line = ",".join(choice(FIELDS) for _ in headers)
            malformed = [
                "",
                " ",
                f"{line},",
                line.partition(",")[2],
                f'{line}"',
                f'"a"{line}',
            ]
            lines += [choice([line] * 14 + malformed)] * choice([1, 1, 1, 2])
        return choice(["\n", "\r\n"]).join(lines) + choice(["", "\n", "\r\n"])

    def _json_text(self) -> str:
        choice = self.random.choice
        schema_mismatches = [
            {},
            {"venue": 7, "city": True, "seats": [1]},
            {"Venue": "x", "state": 1.5},
        ]
        stadiums = [self._stadium() for _ in range(choice([1, 6]))] + [
            choice(schema_mismatches)
        ]
        text = json.dumps(stadiums, indent=choice([None, 2]))
        malformed = [
            "",
            "[]",
            text[:-9],
            f"{text} x",
            f"{text},[]",
            f"{text[:-1]},null]",
            "[1]",
        ]
        return choice(
            [text] * 9 + malformed + [json.dumps(stadiums[0]), "[{'venue': 'x'}]"]
        )

    def _uploads(self) -> list[dict]:
        choice, files = self.random.choice, []
        layouts = {layout.path: layout for layout in CSV_LAYOUTS}
        for upload_id in range(2**33, 2**33 + 40):
            for path in REQUIRED_PATHS:
                for _ in range(choice([1, 1, 1, 2])):
                    is_json = path == STADIUMS_PATH
                    text = (
                        self._json_text() if is_json else self._csv_text(layouts[path])
                    )
                    files.append(
                        {
                            "upload_id": upload_id,
                            "file_path": choice(
                                [path] * 18 + [path.upper(), f"old/{path}"]
                            ),
                            "arrived_at": datetime(2023, 1, 1)
                            + timedelta(self.random.random()),
                            "file_text": text,
                        }
                    )
        return files
