"""Small input tables covering the edge cases that their schemas allow.

All data is synthetic, including the deliberately malformed JSON and CSV text. Keys are skewed: one
player, game, team, box-score ID and date each account for about a third of their table's rows.
"""

import json
import random
import re
from datetime import UTC, datetime, timedelta

from matchframe.schemas import BODY_MEASURES, BOX_SCORE_SCHEMA, FEATURES, SIDES

_SKEWED_DATE = "2021-03-14 02:30:00"
_EDGE_CASE_DATES = (
    None,
    "",
    "TBD",
    "2023-02-30",
    "0000-00-00",
    "2021-1-5",
    "2021-01-05 24:00:00",
    "2021-01-05Z",
    " 2021-01-05",
    "2021-01-05\n",
    "2021-01-05T10:00",
    "2021-01-05T10:00:00.1234567Z",
    "2019-12-31T23:00:00-05:00",
    "2020-01-01 00:30:00+02:00",
    "2021-03-14T02:30:00.000Z",
    "2021-03-14T08:00:00+05:30",
    "2021-03-14 02:30:00.000001 UTC",
    "2024-02-29",
    "2025-04-15",
    "2025-04-15 12:00:00",
    "2023-12-31T23:30:00-00:45",
)
_MINUTES = (
    "12",
    "30",
    "7",
    " 7 ",
    "12.5",
    "1e1",
    ".5",
    "-3",
    "34:12",
    "3:4",
    "DNP",
    "1d",
    "1_0",
    "nan",
    "inf",
    "1e999",
    "",
    "7\n",
    "٣",
)
_NAMES = (
    ("Ann", "Lee"),
    ("Ann", "Lee"),
    ("Zoé", "Roy"),
    ("Zoe\u0301", "Roy"),
    ("Bo", "van Dam"),
    ('Al "Stilts"', "Poe"),
    ("Cy", "Fox, Jr."),
    ("", "Ray"),
    (None, "Ray"),
    ("Di", "Sun "),
    ("Ed", "No\u00a0Break"),
    ("Flo", "x" * 3000),
)
_TEAM_NAMES = (
    "Elm Owls",
    "ELM OWLS",
    "Elm Owls ",
    'Fir "Big" Cats',
    "Oak, Rams",
    "Øy Elks",
    "",
)
_SOURCES = ("a.csv", "A.csv", "b/c=1.csv", "007", "", "é.csv")
_MALFORMED_BODIES = (
    None,
    "",
    "null",
    "<html>down</html>",
    '{"message":"slow down"}',
    '{"data":null,"meta":{}}',
    '{"data":{"id":1}}',
    '{"data":"none"}',
    '[{"data":[]}]',
    '{"data":[]} trailing',
    '{"data":[{"id":1}]}}',
    '{"data":[]},{"data":[]}',
    "{'data':[]}",
    '{"data":[{"id":1}],"meta":{"total_pages":3}',
    '{"data":7,"meta":{"total_pages":40}}',
)


class _DataGenerator(random.Random):
    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def key(self, cardinality):
        """Return a nullable key below `cardinality`, skewed so that about a third of the values are 1."""
        return self.maybe(1 if self.random() < 1 / 3 else self.randrange(cardinality))

    def date(self):
        day = datetime(2019, 9, 1) + timedelta(days=self.randrange(0, 2200, 37))
        valid_date = day.strftime(self.choice(["%Y-%m-%d", "%Y-%m-%dT19:00:00-06:00"]))
        return self.choices(
            [_SKEWED_DATE, self.choice(_EDGE_CASE_DATES), valid_date], [2, 1, 3]
        )[0]

    def statistic(self):
        edge_cases = [None, float("nan"), float("inf"), -2.0, -0.0, 0.25]
        return (
            self.choice(edge_cases)
            if self.random() < 0.1
            else float(self.randrange(1, 12))
        )

    def line(self):
        game_id = self.key(40)
        player_id = self.key(30)
        team_id = self.key(5)
        first_name, last_name = _NAMES[(player_id or 0) % len(_NAMES)]
        row = {name: self.statistic() for name in (*FEATURES, *BODY_MEASURES)}
        row |= {
            "id": self.key(300),
            "min": self.maybe(self.choice(_MINUTES)),
            "blk": self.maybe(0.1),
        }
        row |= {
            "player_id": player_id,
            "player_first_name": first_name,
            "player_last_name": last_name,
        }
        row |= {
            "team_id": team_id,
            "team_abbreviation": self.maybe(f"T{team_id}"),
            "game_id": game_id,
        }
        # Seed by game ID so that most rows of a game share the same game attributes.
        game_rng = self if self.random() < 0.15 else _DataGenerator(game_id or 0)
        row |= {
            "game_date": game_rng.date(),
            "game_season": game_rng.maybe(game_rng.choice([2020, 2021])),
        }
        for side in SIDES:
            row |= {
                f"game_{side}_team_id": game_rng.key(5),
                f"game_{side}_team_score": game_rng.statistic(),
            }
        return row | {"player_weight_pounds": None}

    def game(self):
        game = {
            "id": self.key(150),
            "date": self.date(),
            "season": self.maybe(self.choice([0, 2020, 2021]), 0.2),
            "postseason": self.maybe(self.random() < 0.2),
            "status": self.choice(
                ["Final"] * 6 + ["Scheduled", "Scheduled", "final", "", None]
            ),
        }
        for side in SIDES:
            game[f"{side}_team_id"] = self.key(7)
            game[f"{side}_team_full_name"] = self.maybe(self.choice(_TEAM_NAMES))
            game[f"{side}_team_score"] = self.maybe(self.randrange(95, 101))
        return game

    def player(self):
        first_name, last_name = self.choice(_NAMES)
        return {
            "id": self.key(45),
            "first_name": first_name,
            "last_name": last_name,
            "position": self.maybe("G"),
            "height_feet": self.maybe(6),
            "team": self.maybe("ELM"),
            "team_id": self.key(7),
        }

    def stat_record(self):
        box_score = {
            name: None if value in (float("inf"), "inf") else value
            for name, value in self.line().items()
        }
        return self.nested(box_score, ["game", "player", "team"])

    def game_record(self):
        return self.nested(
            self.game() | {"period": 4, "time": " "}, ["home_team", "visitor_team"]
        )

    def player_record(self):
        player = self.player()
        player["team_abbreviation"] = player.pop("team")
        return self.nested(player, ["team"])

    def nested(self, flat_record, struct_names):
        """Build a nested feed record with some missing, null or unexpected fields and objects."""
        record = {name: {} for name in struct_names}
        for name, value in flat_record.items():
            parent = next(
                (parent for parent in struct_names if name.startswith(f"{parent}_")),
                None,
            )
            if self.random() < 0.03:
                continue
            if parent and name != f"{parent}_score":
                record[parent][name.removeprefix(f"{parent}_")] = value
            else:
                record[name] = value
        if self.random() < 0.1:
            record[self.choice(struct_names)] = self.choice([None, {}])
        if self.random() < 0.2:
            record["Extra"] = self.choice([[], "7", 7.5, {"a": {"b": {"c": False}}}])
        return self.maybe(record, 0.02)

    def responses(self, make_record):
        requests = [
            (crawl_id, page)
            for crawl_id in (1, 1, 1, 2, 2, 3, 4)
            for page in range(-1, 7)
        ]
        requests = self.sample(requests, 50) + [(5, 0), (6, 0), (7, 0)]
        rows = []
        for fetch_id, (crawl_id, page) in enumerate(requests):
            meta = {6: {"total_pages": 0}, 7: None}.get(
                crawl_id, {"total_pages": self.choice([4, 5, 9, None])}
            )
            records = [make_record() for _ in range(self.choice([0, 4, 9]))]
            body = json.dumps(
                {"data": records, "meta": meta}, ensure_ascii=self.random() < 0.5
            )
            rows.append(
                {
                    "crawl_id": crawl_id,
                    "page": page,
                    "body": body[:-9] if crawl_id == 5 else body,
                }
            )
        rows += [
            {"crawl_id": self.randint(2, 4), "page": self.randrange(8), "body": body}
            for body in _MALFORMED_BODIES
        ]
        self.shuffle(rows)
        for fetch_id, row in enumerate(rows):
            row["fetch_id"] = 3 * fetch_id
            row["fetched_at"] = datetime(
                2025, 11, 2, 4 + self.randrange(4), 30, tzinfo=UTC
            )
            row["http_status"] = self.choice([200, 200, 200, 429, 500, None])
        return self.sample(rows, len(rows))

    def csv_file(self, num_rows):
        columns = self.sample(
            list(BOX_SCORE_SCHEMA), len(BOX_SCORE_SCHEMA) - self.randrange(4)
        ) + self.choice([[], ["", "note"]])
        header = [re.sub("^(game|player|team)_", r"\1.", name) for name in columns]
        lines = [",".join(self.csv_field(name) for name in header)]
        for _ in range(num_rows):
            box_score = self.line() | {"min": self.choice(_MINUTES).strip("\n")}
            box_score[self.choice(columns)] = self.choice(
                ["n/a", "1,5", " 4 ", "+4", "-4", "9" * 20, ""]
            )
            line = ",".join(self.csv_field(box_score.get(name)) for name in columns)
            malformed_lines = [
                "",
                " ",
                line[: len(line) // 2],
                f"{line},x",
                f'{line}"',
                f'"{line}',
            ]
            lines.append(self.choice(malformed_lines) if self.random() < 0.2 else line)
        line_ending = self.choice(["\n", "\r\n"])
        return line_ending.join(lines) + self.choice([line_ending, ""])

    def csv_field(self, value):
        text = "" if value is None else str(value)
        needs_quotes = "," in text or '"' in text or self.random() < 0.02
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def numbered(self, rows):
        """Assign each row a unique `row_no`, with gaps and in random order."""
        row_numbers = self.sample(range(-5, 3 * len(rows)), len(rows))
        return [
            row | {"row_no": row_number} for row, row_number in zip(rows, row_numbers)
        ]


def generate_tables(seed=1):
    """Generate all input tables as lists of dictionaries."""
    generator = _DataGenerator(seed)
    base_rows = [generator.line() for _ in range(500)]
    box_scores = [
        row | {"source": generator.choice(_SOURCES)}
        for row in base_rows + base_rows[:80]
    ]
    players = [generator.player() for _ in range(70)]
    lookup_names = [
        None,
        "",
        "Ann",
        "ann lee",
        "Ann Lee",
        "Ann Lee",
        " Ann\t Lee Jr.",
        "Bo van Dam",
        "Zoé\x0bRoy",
        "Zoe\u0301 Roy",
        "Di Sun",
        "Ed No\u00a0Break",
        "No Body",
    ]
    lookups = [
        {"kind": "player", "player_name": name, "game_id": 2} for name in lookup_names
    ]
    lookups += [
        {"kind": "game", "game_id": generator.key(45), "player_name": "Ann Lee"}
        for _ in range(20)
    ]
    lookups += [
        {
            "kind": generator.choice(["team", "team", "Team"]),
            "team_name": name,
            "since": generator.date(),
        }
        for name in (*_TEAM_NAMES, None) * 3
    ]
    weight_indices = [(1, unit, slot) for unit in range(64) for slot in range(-1, 19)]
    weight_indices += [(2, 0, slot) for slot in range(-1, 64)]
    weight_indices = generator.sample(weight_indices, 1200) + [
        (1, 64, 0),
        (1, 0, 19),
        (1, 0, -2),
        (2, 1, 0),
        (3, 0, 0),
    ]
    csv_contents = [
        "",
        "id,pts",
        "id,pts\r\n",
        *(generator.csv_file(num_rows) for num_rows in (1, 2, 8, 20, 20, 90)),
    ]
    team_records = [(0, 0), (5, 10), (None, 4), (3, None), (2, 9)]
    return {
        "box_scores": generator.numbered(box_scores),
        "games": generator.numbered([generator.game() for _ in range(300)]),
        "teams": [
            {
                "team_id": team_id,
                "full_name": _TEAM_NAMES[team_id],
                "team_wins": wins,
                "team_games_played": games_played,
            }
            for team_id, (wins, games_played) in enumerate(team_records)
        ],
        "players": players + players[:1] * 35,
        "game_pages": generator.responses(generator.game_record),
        "player_pages": generator.responses(generator.player_record)[:20],
        "stat_pages": generator.responses(generator.stat_record),
        "stat_files": [
            {"file_name": f"f{i}.csv", "content": text}
            for i, text in enumerate(csv_contents)
        ],
        "lookups": [lookup | {"lookup_id": i} for i, lookup in enumerate(lookups)],
        "net_weights": [
            {
                "layer": layer,
                "unit": unit,
                "slot": slot,
                "weight": generator.uniform(-0.2, 0.2),
            }
            for layer, unit, slot in weight_indices
        ],
    }
