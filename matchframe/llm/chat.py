r"""Convert chat event logs to training text with a loss mask.

A log has one row per event: `conv_id`, `message_id`, `seq` (the event's order within its
conversation), `kind`, `role` and `text`. The event kinds are:

* `start`: initialize the message with `text`;
* `delta`: append streamed `text` to the message;
* `edit`: replace the characters in [`edit_start`, `edit_end`) with `text`. Both columns are
  optional and zero-based, and the range defaults to the whole message;
* `regenerate`: reset the message to `text`, even if it was deleted;
* `delete`: mark the message as deleted.

A turn is rendered as `<turn><role>user</role>Hello</turn>` followed by a newline. Any of these four
markers inside a role or text is escaped with a backslash after its `<`. Markers that already have
backslashes there get one more, so escaping round-trips exactly. All other text is unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.sql import string
from matchframe.operators.columns import require_columns
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_lookup
from matchframe.operators.running import add_row_numbers, running_totals
from matchframe.operators.slices import Slicing
from matchframe.sources.tables import materialize

_OPEN = "<turn><role>"
_BETWEEN = "</role>"
_CLOSE = "</turn>\n"
_MARKER_NAME_PATTERN = "/?(?:turn|role)>"
_MESSAGE_KEYS = ["conv_id", "message_id"]


def format_conversations(
    events: DataFrame, loss_role: str = "assistant", part_chars: int = 1 << 18
) -> DataFrame:
    """Replay an event log and render the final messages; see `replay_events` and `render_messages`."""
    return render_messages(replay_events(events), loss_role, part_chars)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each completed turn (`conv_id`, `turn`, `role`, `text`) to a single `start` event.

    Every row becomes a message, including duplicates. Rows with a null `turn` sort last, and ties
    are broken by role and then by text hash.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "conversations")
    keyed_df = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS is_late",
        "turn",
        "role",
        "xxhash64(text) AS code",
        "text",
    )
    numbered_df = add_row_numbers(
        keyed_df, ["conv_id"], ["is_late", "turn", "role", "code"], "seq"
    )
    return numbered_df.selectExpr(
        "conv_id", "seq AS message_id", "seq", "'start' AS kind", "role", "text"
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay events to get the final state of each non-deleted message.

    Returns `conv_id`, `message_id`, the `seq` of the message's first event, `role` and the final `text`.

    Events are grouped by message, so a large conversation is distributed across tasks. Skewed messages
    are first compacted in parallel, so a single task only receives the text and partial edits since
    the last full rewrite.

    Duplicate events are applied once. Ties on `seq` are applied in the order start, regenerate, delta,
    edit, delete, and a null `seq` sorts first. Null text is treated as empty. The role is the latest
    non-null one, or empty if there is none. Null ids are valid keys. Unknown event kinds and extra
    columns are ignored, and empty input returns no rows.
    """
    require_columns(
        events, ["conv_id", "message_id", "seq", "kind", "role", "text"], "events"
    )
    start, end = (
        f"int({name if name in events.columns else 'NULL'})"
        for name in ("edit_start", "edit_end")
    )
    event_struct = f"""struct(
        seq, array_position(array('start', 'regenerate', 'delta', 'edit', 'delete'), string(kind)) AS precedence,
        kind, string(role) AS role, coalesce(string(text), '') AS text, greatest({start}, 0) AS start, {end} AS end)"""
    valid_events = events.selectExpr(
        *_MESSAGE_KEYS, "seq", f"{event_struct} AS event"
    ).filter("event.precedence > 0")
    if (slicing := Slicing.find(events, _MESSAGE_KEYS, ["seq"])).cuts:
        compacted_events = _with_joined_deltas(
            _compact_events(valid_events.filter(slicing.is_cut())), slicing
        )
        valid_events = valid_events.filter(f"NOT {slicing.is_cut()}").unionByName(
            compacted_events
        )
    logs = aggregate(
        valid_events, _MESSAGE_KEYS, {"log": "sort_array(collect_set(event))"}
    )
    edit_suffix = "IF(event.end IS NULL, '', substring(message.text, greatest(event.start, event.end) + 1))"
    final_state = f"""aggregate(log, struct('' AS role, '' AS text, false AS is_deleted), (message, event) -> struct(
        coalesce(event.role, message.role) AS role,
        CASE event.kind
            WHEN 'delta' THEN message.text || event.text
            WHEN 'edit' THEN left(message.text, event.start) || event.text || {edit_suffix}
            ELSE event.text
        END AS text,
        event.kind = 'delete' OR message.is_deleted AND event.kind IN ('delta', 'edit') AS is_deleted))"""
    messages = logs.selectExpr(
        "conv_id", "message_id", "log[0].seq AS seq", f"inline(array({final_state}))"
    )
    return messages.filter("NOT is_deleted").drop("is_deleted")


def _compact_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and drop those superseded by a message's last full rewrite.

    Earlier events are kept if they determine the message's position, role or deletion status.
    """
    is_reset = "event.kind NOT IN ('delta', 'edit')"
    is_rewrite = (
        f"{is_reset} OR event.kind = 'edit' AND event.start = 0 AND event.end IS NULL"
    )
    seq_bounds = aggregate(
        events,
        _MESSAGE_KEYS,
        {
            "begun": "min(seq)",
            "named": "max(seq) FILTER (WHERE event.role IS NOT NULL)",
            "restarted": f"max(seq) FILTER (WHERE {is_reset})",
            "rewritten": f"max(seq) FILTER (WHERE {is_rewrite})",
        },
    )
    is_required = "coalesce(seq >= rewritten, true) OR seq IN (begun, named, restarted)"
    return (
        join_lookup(events, seq_bounds, _MESSAGE_KEYS, nulls_match=True)
        .filter(is_required)
        .select(*events.columns)
        .distinct()
    )


def _with_joined_deltas(events: DataFrame, slicing: Slicing) -> DataFrame:
    """Merge consecutive deltas within each slice into a single delta, leaving other events unchanged."""
    is_delta = "event.kind = 'delta'"
    window_spec = "PARTITION BY conv_id, message_id, slice ORDER BY event"
    sliced_df = slicing.assign(events, "slice").selectExpr(
        "*", f"count_if(NOT {is_delta}) OVER ({window_spec}) AS run"
    )
    runs = aggregate(
        sliced_df.filter(is_delta),
        [*_MESSAGE_KEYS, "slice", "run"],
        {"log": "sort_array(collect_list(event))"},
    )
    last_role = F.expr("try_element_at(array_compact(log.role), -1)")
    text = F.expr("concat_ws('', log.text)")
    merged_event = F.expr("log[0]").withField("role", last_role).withField("text", text)
    deltas = runs.select(
        *_MESSAGE_KEYS, F.expr("log[0].seq AS seq"), merged_event.alias("event")
    )
    return deltas.unionByName(events.filter(f"NOT {is_delta}"))


def render_messages(
    messages: DataFrame, loss_role: str = "assistant", part_chars: int = 1 << 18
) -> DataFrame:
    """Render messages as one row per `conv_id` and `part`, with `n_turns`, `text` and `loss_spans`.

    Turns are ordered by `seq`, then `message_id`. A turn's part is its start offset divided by
    `part_chars`, so most conversations fit in part 0 and long ones are never collected whole.
    Loss spans are end-exclusive code point ranges that cover exactly the texts of `loss_role`.
    """
    turns = materialize(
        messages.selectExpr(
            "conv_id",
            "seq",
            "message_id",
            f"role = {string(loss_role)} AS bears_loss",
            f"concat({string(_OPEN)}, {escape_markers('role')}, {string(_BETWEEN)}) AS head",
            f"{escape_markers('text')} AS body",
        ).selectExpr("*", f"length(head) + length(body) + {len(_CLOSE)} AS chars")
    )
    turns_with_offsets = running_totals(
        turns,
        ["conv_id"],
        ["seq", "message_id"],
        {"offset": "sum(chars)"},
        include_current=False,
    )
    parts = aggregate(
        turns_with_offsets.selectExpr("*", f"offset DIV {part_chars} AS part"),
        ["conv_id", "part"],
        {"turns": "sort_array(collect_list(struct(offset, head, body, bears_loss)))"},
    )
    body_start = "int(turn.offset - turns[0].offset) + length(turn.head)"
    return parts.selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        f"concat_ws('', transform(turns, turn -> concat(turn.head, turn.body, {string(_CLOSE)}))) AS text",
        f"""transform(filter(turns, turn -> turn.bears_loss),
            turn -> struct({body_start} AS start, {body_start} + length(turn.body) AS end)) AS loss_spans""",
    )


def escape_markers(text: str) -> str:
    """Build an expression that escapes turn and role markers in `text`."""
    return rf"regexp_replace({text}, r'<(\\*{_MARKER_NAME_PATTERN})', r'<\\$1')"


def unescape_markers(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*{_MARKER_NAME_PATTERN})', r'<$1')"


def parse_turns(text: str) -> str:
    """Build an expression that parses rendered text into an array of (`role`, `text`) structs."""
    turn_pattern = string(f"(?s){_OPEN}(.*?){_BETWEEN}(.*?){_CLOSE}")
    roles, bodies = (
        f"regexp_extract_all({text}, {turn_pattern}, {group})" for group in (1, 2)
    )
    return f"zip_with({roles}, {bodies}, (role, body) -> struct({unescape_markers('role')} AS role, {unescape_markers('body')} AS text))"


def extract_loss_texts(text: str, spans: str) -> str:
    """Build an expression that extracts and unescapes the text of each loss span."""
    return f"transform({spans}, span -> {unescape_markers(f'substring({text}, span.start + 1, span.end - span.start)')})"
