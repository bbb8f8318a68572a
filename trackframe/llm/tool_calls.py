"""Convert chat logs to canonical JSON messages and link tool calls to their results.

An assistant turn makes a call as ``<tool_call>{"id": …, "name": …, "arguments": {…}}</tool_call>``, where an
argument ``{"$result": id}`` references another call's result. A turn with the role ``tool`` contains results as
``<tool_response>{"id": …, "content": …}</tool_response>``. Results may be logged in any turn and any order.

Each turn is parsed once, and its messages are materialized in place. Links and ordering are computed from identifiers
alone and joined back, so no text is shuffled. No stage collects a whole conversation in one task, so conversations
can be arbitrarily long.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode
from pyspark.sql.pandas.types import from_arrow_type

from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.llm.frames import MaterializedBlocks, rank_in_blocks, sanitize_text
from trackframe.llm.kernels.messages import MESSAGE_TYPE, TurnParser, check_schema
from trackframe.operators.joins import balanced_join
from trackframe.sources.scratch import materialize

# A conversation's messages are ranked in blocks of this many turns.
_TURNS_PER_BLOCK = 64

_MESSAGES_PER_BLOCK = 4096

# Messages sort by turn, tie-breaker and step within the turn. A result inherits these and the slot from its call.
_ORDER = ("turn", "tie", "step", "slot")

_LINK_PROBLEM_SQL = """CASE
    WHEN kind = 'call' AND site != called THEN 'duplicate_call'
    WHEN kind = 'call' AND answered IS NULL THEN 'unanswered_call'
    WHEN kind = 'result' AND called IS NULL THEN 'orphan_result'
    WHEN kind = 'result' AND site != answered THEN 'duplicate_result'
    WHEN kind = 'need' AND (answered IS NULL OR called IS NULL OR called.place >= site.place) THEN 'unmet_need'
END || ': ' || link.call_id"""


def link_tool_calls(
    turns_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into messages in topological order.

    ``tool_schemas`` maps each tool name to the JSON Schema of its arguments. Returns ``conv_id``, the 0-based
    ``position``, the source ``turn``, ``role``, the canonical JSON ``message`` and its sorted ``problems``. Turn order
    is preserved, a turn is split where one of its calls depends on another's result, and results directly follow the
    calling message, in call order.

    Invalid messages are flagged, not dropped. The problem codes are ``unknown_role``, ``malformed_call``,
    ``malformed_result`` and, with the identifier appended, ``unknown_tool``, ``invalid_arguments``,
    ``unanswered_call``, ``orphan_result``, ``duplicate_call`` and ``duplicate_result`` (the first occurrence is used),
    and ``unmet_need`` (including cyclic dependencies).

    Null text is treated as empty. Long texts and deeply nested values are never truncated, but a number that is not
    finite or exceeds Python's digit limit is malformed. Null turns sort first, and null ids form one conversation.
    Identical rows are deduplicated, and distinct rows of the same turn are ordered by hash. Other columns are ignored,
    and empty input produces empty output.
    """
    for schema in tool_schemas.values():
        check_schema(schema)
    sanitized_df = turns_df.select(
        "conv_id", "turn", "role", sanitize_text("text").alias("text")
    )
    blocks = MaterializedBlocks(
        _explode_messages(
            derive(sanitized_df, tie="xxhash64(role, text)"), tool_schemas
        ),
        _MESSAGES_PER_BLOCK,
    )
    metadata_df = _extract_message_metadata(
        blocks.rows.withColumnRenamed(blocks.row, "row")
    )
    sort_keys_df, problems_df = _resolve_links(metadata_df.where("NOT is_repeat"))
    ranked_df = rank_in_blocks(
        derive(sort_keys_df, block=f"turn div {_TURNS_PER_BLOCK}"),
        "conv_id",
        "block",
        _ORDER,
        "position",
    )
    annotations_df = (
        ranked_df.select("row", "position")
        .unionByName(problems_df.select("row", "problem"), allowMissingColumns=True)
        .unionByName(
            metadata_df.where("is_repeat").select("row"), allowMissingColumns=True
        )
        .withColumnRenamed("row", blocks.row)
    )
    annotated_df = blocks.annotated(
        annotations_df, position="max(position)", link_problems="collect_set(problem)"
    )
    return annotated_df.where("position IS NOT NULL").selectExpr(
        "conv_id",
        "position",
        "turn",
        "role",
        "message",
        "sort_array(concat(problems, link_problems)) AS problems",
    )


def render_conversations(messages_df: DataFrame, max_messages: int = 1024) -> DataFrame:
    """Join linked messages into ``{"messages":[…]}`` lines: ``conv_id``, ``part``, ``json``, and ``valid``.

    A conversation of more than ``max_messages`` goes on in further parts. A part is valid if it has no problem.
    """
    messages_expr = (
        "array_join(sort_array(collect_list(struct(position, message))).message, ',')"
    )
    return messages_df.groupBy(
        "conv_id", *aliased_exprs(part=f"position div {max_messages}")
    ).agg(
        *aliased_exprs(
            json=f"""'{{"messages":[' || {messages_expr} || ']}}'""",
            valid="every(size(problems) = 0)",
        )
    )


def _explode_messages(
    turns_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Parse each turn's text and explode it into one row per message, indexed by ``step``."""
    schemas = dict(tool_schemas)
    return_type = pa.list_(MESSAGE_TYPE)

    @arrow_udf(from_arrow_type(return_type))
    def parse_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(TurnParser(schemas).messages, roles.to_pylist(), texts.to_pylist())
            ),
            return_type,
        )

    messages_df = turns_df.select(
        "*", posexplode(parse_turns("role", "text")).alias("step", "read")
    )
    return messages_df.selectExpr("* EXCEPT (text, read)", "read.*")


def _extract_message_metadata(messages_df: DataFrame) -> DataFrame:
    """Return each message's ``row``, ``mentions``, log position (``place``) and duplicate flag (``is_repeat``).

    The tie-breaker hash would dominate the shuffle size, so it is kept only where several rows share a turn.
    """
    turns_df = derive(
        messages_df.where("step = 0"),
        key="struct(conv_id, turn)",
        source="struct(conv_id, turn, tie)",
    )
    duplicate_keys_df = materialize(
        turns_df.groupBy("key").count().where("count > 1").drop("count")
    )
    tied_df = balanced_join(
        turns_df.select("key", "source", "row"),
        duplicate_keys_df,
        ["key"],
        "left_semi",
        spread_by=["row"],
    )
    first_rows_df = materialize(
        tied_df.groupBy("source").agg(*aliased_exprs(first_row="min(row)"))
    )
    projected_df = messages_df.selectExpr(
        "struct(conv_id, turn, tie) AS source", "step", "row", "mentions"
    )
    return balanced_join(
        projected_df, first_rows_df, ["source"], "left", spread_by=["row"]
    ).selectExpr(
        "source.conv_id",
        "struct(source.turn, nvl2(first_row, source.tie, 0) AS tie, step) AS place",
        "row",
        "mentions",
        "nvl(row - step != first_row, false) AS is_repeat",
    )


def _resolve_links(metadata_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: the sort keys for each message ``row``, and one row per link ``problem``.

    Only identifiers that fail validation are joined back to their mentions.
    """
    mentions_df = metadata_df.selectExpr(
        "conv_id", "place", "row", "inline(mentions)"
    ).selectExpr(
        "kind", "struct(conv_id, call_id) AS link", "struct(place, slot, row) AS site"
    )
    calls_df = (
        mentions_df.where("kind != 'result'")
        .groupBy("link")
        .agg(
            *aliased_exprs(
                called="min(if(kind = 'call', site, NULL))",
                needed="min(if(kind = 'need', site.place, NULL))",
                n_calls="count_if(kind = 'call')",
            )
        )
    )
    results_df = (
        mentions_df.where("kind = 'result'")
        .groupBy("link")
        .agg(*aliased_exprs(answered="min(site)", n_results="count(*)"))
    )
    is_valid = "n_calls <=> 1 AND n_results <=> 1 AND nvl(called.place < needed, true)"
    links_df = calls_df.join(results_df.hint("shuffle_hash"), "link", "full")
    links_df = materialize(
        links_df.selectExpr("link", "called", "answered", f"{is_valid} AS is_sound")
    )

    candidates_df = balanced_join(
        mentions_df,
        materialize(links_df.where("NOT is_sound")),
        ["link"],
        spread_by=["site"],
    )
    checked_df = candidates_df.selectExpr(
        "link.conv_id",
        "site.place",
        "site.row",
        "kind",
        f"{_LINK_PROBLEM_SQL} AS problem",
    )
    problems_df = materialize(checked_df.where("problem IS NOT NULL"))

    log_order_exprs = ("conv_id", "place.*", "-1 AS slot", "row")
    non_results_df = metadata_df.where(
        "NOT array_contains(mentions.kind, 'result')"
    ).selectExpr(*log_order_exprs)
    unmatched_results_df = problems_df.where("kind = 'result'").selectExpr(
        *log_order_exprs
    )
    matched_results_df = links_df.where(
        "called IS NOT NULL AND answered IS NOT NULL"
    ).selectExpr("link.conv_id", "called.place.*", "called.slot", "answered.row")
    return (
        non_results_df.union(unmatched_results_df).union(matched_results_df),
        problems_df,
    )
