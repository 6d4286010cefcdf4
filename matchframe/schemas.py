"""Column lists and table schemas shared by all jobs.

A schema maps column names to Spark SQL types, in column order.
"""

from collections.abc import Mapping

from matchframe.functions.sql import quoted

Schema = Mapping[str, str]

# Box-score statistics, in the input order expected by the neural networks.
FEATURES = (
    "ast",
    "blk",
    "dreb",
    "fg3_pct",
    "fg3a",
    "fg3m",
    "fg_pct",
    "fga",
    "fgm",
    "ft_pct",
    "fta",
    "ftm",
    "min",
    "oreb",
    "pf",
    "pts",
    "reb",
    "stl",
    "turnover",
)
GAME_SCORES = ("game_home_team_score", "game_visitor_team_score")
BODY_MEASURES = ("player_height_feet", "player_height_inches", "player_weight_pounds")

# Columns that normalization scales to [0, 1].
SCALED_COLUMNS = (*FEATURES, *GAME_SCORES, *BODY_MEASURES)

# Game matrix columns. Consumers index the matrix by position, so order matters: here `min`
# precedes `ftm`, and the visitor score precedes the home score.
AVERAGED_COLUMNS = (
    "id",
    "ast",
    "blk",
    "dreb",
    "fg3_pct",
    "fg3a",
    "fg3m",
    "fg_pct",
    "fga",
    "fgm",
    "ft_pct",
    "fta",
    "min",
    "ftm",
    "oreb",
    "pf",
    "pts",
    "reb",
    "stl",
    "turnover",
    "game_visitor_team_score",
    "game_home_team_score",
    *BODY_MEASURES,
)

PLAYER_NAME_COLUMNS = ("player_first_name", "player_last_name")
SIDES = ("home", "visitor")
OPPONENT = {"home": "visitor", "visitor": "home"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def to_struct_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL struct type for a nested column."""
    return f"struct<{to_ddl(schema)}>"


def _prefix_fields(prefix: str, schema: Schema) -> Schema:
    return {f"{prefix}_{name}": data_type for name, data_type in schema.items()}


# Minutes arrive as strings, often in clock format or as a status such as "DNP".
_STAT_FIELDS = {"id": "bigint", **dict.fromkeys(FEATURES, "double"), "min": "string"}
_STAT_GAME_FIELDS = {
    "id": "bigint",
    "date": "string",
    "season": "bigint",
    "home_team_id": "bigint",
    "home_team_score": "double",
    "visitor_team_id": "bigint",
    "visitor_team_score": "double",
}
_STAT_PLAYER_FIELDS = {
    "id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "height_feet": "double",
    "height_inches": "double",
    "weight_pounds": "double",
}
_STAT_TEAM_FIELDS = {"id": "bigint", "abbreviation": "string"}
_TEAM_FIELDS = {
    **_STAT_TEAM_FIELDS,
    "city": "string",
    "conference": "string",
    "full_name": "string",
}

# Raw record schemas for the three feeds.
STAT_RECORD_SCHEMA = {
    **_STAT_FIELDS,
    "game": to_struct_ddl(_STAT_GAME_FIELDS),
    "player": to_struct_ddl(_STAT_PLAYER_FIELDS),
    "team": to_struct_ddl(_STAT_TEAM_FIELDS),
}
GAME_RECORD_SCHEMA = {
    "id": "bigint",
    "date": "string",
    "home_team": to_struct_ddl(_TEAM_FIELDS),
    "home_team_score": "bigint",
    "period": "bigint",
    "postseason": "boolean",
    "season": "bigint",
    "status": "string",
    "time": "string",
    "visitor_team_score": "bigint",
    "visitor_team": to_struct_ddl(_TEAM_FIELDS),
}
PLAYER_RECORD_SCHEMA = {
    "id": "bigint",
    "first_name": "string",
    "height_feet": "bigint",
    "height_inches": "bigint",
    "last_name": "string",
    "position": "string",
    "team": to_struct_ddl(_TEAM_FIELDS),
    "weight_pounds": "bigint",
}

# Flattened schemas.
BOX_SCORE_SCHEMA = {
    **_STAT_FIELDS,
    **_prefix_fields("game", _STAT_GAME_FIELDS),
    **_prefix_fields("player", _STAT_PLAYER_FIELDS),
    **_prefix_fields("team", _STAT_TEAM_FIELDS),
}
GAME_SCHEMA = {
    "id": "bigint",
    "date": "string",
    "season": "bigint",
    "postseason": "boolean",
    "status": "string",
    "home_team_id": "bigint",
    "home_team_full_name": "string",
    "home_team_score": "bigint",
    "visitor_team_id": "bigint",
    "visitor_team_full_name": "string",
    "visitor_team_score": "bigint",
}
TYPED_GAME_SCHEMA = {**GAME_SCHEMA, "date": "timestamp"}
PLAYER_SCHEMA = {
    "id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "position": "string",
    "height_feet": "bigint",
    "height_inches": "bigint",
    "weight_pounds": "bigint",
    "team": "string",
    "team_id": "bigint",
}
TEAM_SCHEMA = {
    "team_id": "bigint",
    "abbreviation": "string",
    "full_name": "string",
    "team_wins": "bigint",
    "team_games_played": "bigint",
}
RESPONSE_SCHEMA = {
    "fetch_id": "bigint",
    "crawl_id": "bigint",
    "page": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
LOOKUP_SCHEMA = {
    "lookup_id": "bigint",
    "kind": "string",
    "player_name": "string",
    "game_id": "bigint",
    "team_name": "string",
    "since": "string",
}
WEIGHT_SCHEMA = {"layer": "int", "unit": "int", "slot": "int", "weight": "double"}

# Input tables in a data folder, each stored as `<name>.parquet`.
INPUT_TABLE_SCHEMAS = {
    "box_scores": {"row_no": "bigint", "source": "string", **BOX_SCORE_SCHEMA},
    "games": {"row_no": "bigint", **GAME_SCHEMA},
    "teams": TEAM_SCHEMA,
    "players": PLAYER_SCHEMA,
    "game_pages": RESPONSE_SCHEMA,
    "player_pages": RESPONSE_SCHEMA,
    "stat_pages": RESPONSE_SCHEMA,
    "stat_files": {"file_name": "string", "content": "string"},
    "lookups": LOOKUP_SCHEMA,
    "net_weights": WEIGHT_SCHEMA,
}

# Response landing table and record schema for each feed.
FEED_TABLES = {"games": "game_pages", "players": "player_pages", "stats": "stat_pages"}
FEED_RECORD_SCHEMAS = {
    "games": GAME_RECORD_SCHEMA,
    "players": PLAYER_RECORD_SCHEMA,
    "stats": STAT_RECORD_SCHEMA,
}
