"""Convert chat logs with tool calls to canonical JSON, using only built-in Spark functions.

A log has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, an assistant's
``tool_calls``, and the ``tool_call_id`` that a result refers to. A call is a struct of ``id``,
``name``, ``arguments`` as JSON text, and the ids that it ``depends_on``. Results are logged as they
arrive, so they may be out of order, missing, duplicated or orphaned.

Linking never collects a whole conversation. Calls are joined to results on conversation and id,
without their text and arguments, and calls are only ever aggregated per message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    first,
    flatten,
    floor,
    inline,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import labels_where, let
from tillhouse.llm.json_schema import violations
from tillhouse.llm.tasks import stored
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import with_exclusive_prefix_sum
from tillhouse.operators.skew import salted_join

MESSAGES_PER_PART = 256
MAX_BROADCAST_SCHEMA_BYTES = 8 << 20

_MESSAGE_KEY = ["conversation", "message"]
_CALL_KEY = ["conversation", "id"]
_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}


def link_tool_calls(log: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each message as canonical ``json``, with its sort key ``place`` and its ``problems``.

    ``tools`` has each tool's ``name`` and the JSON Schema of its ``parameters``. Within a message,
    calls follow their dependencies and otherwise keep their order. Each result is placed directly
    after the message containing its call, in call order, and is given the tool's name. Canonical
    JSON has sorted keys, no whitespace and no null fields in the message itself.

    Invalid records are flagged rather than dropped. ``problems`` lists ``<call id>: <problem>``
    entries. For calls, these are ``missing_id``, ``duplicate_id``, ``no_result``,
    ``unknown_dependency``, ``unknown_tool``, ``invalid_json``, ``dependency_cycle`` and argument
    schema violations. For results, they are ``orphan_result`` and ``duplicate_result``.

    Identical rows are deduplicated. A null ``conv_id`` is treated as a regular conversation, null
    turns sort first, and ties within a turn are broken by hash. Only the first call and the first
    result for an id are linked. Texts are never truncated, other columns are ignored, and an empty
    log produces no rows.
    """
    content_columns = ["role", "text", "tool_calls", "tool_call_id"]
    digest = xxhash64(to_json(struct(*content_columns))).alias("digest")
    message = struct(col("turn").cast("long").alias("turn"), digest).alias("message")
    keyed = log.select(
        struct("conv_id").alias("conversation"), message, *content_columns
    )
    is_plain = isnull("tool_calls") & isnull("tool_call_id")

    sorted_calls = _sort_topologically(col("tool_calls"))
    tool_messages = stored(
        keyed.filter(~is_plain).withColumn("tool_calls", sorted_calls)
    )
    calls = tool_messages.select(*_MESSAGE_KEY, inline("tool_calls"))
    linked = _reassemble_messages(
        tool_messages,
        _serialise_calls(calls, tools),
        _validate_call_links(tool_messages, calls),
    )
    return _format_messages(
        union_all([linked, keyed.filter(is_plain).drop("tool_calls").distinct()])
    )


def build_transcripts(
    messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate each conversation's linked messages into a ``json`` array, with their problems.

    Conversations longer than ``messages_per_part`` messages are split across rows with increasing
    ``part`` numbers. A result is always in the same part as its call.
    """
    entry = struct("place", "json", "problems").alias("entry")
    conversation = struct("conv_id").alias("conversation")
    entries = stored(messages.select(conversation, entry, "n_calls"))
    sorted_entries = sort_array(collect_list("entry")).alias("all")
    parts = _assign_parts(entries, messages_per_part).groupBy(
        "conversation.conv_id", "part"
    )
    return parts.agg(sorted_entries, F.sum("n_calls").alias("n_calls")).select(
        "conv_id",
        "part",
        size("all").cast("long").alias("n_messages"),
        "n_calls",
        flatten("all.problems").alias("problems"),
        concat(lit("["), array_join("all.json", ","), lit("]")).alias("json"),
    )


def _assign_parts(entries: DataFrame, messages_per_part: int) -> DataFrame:
    """Add each entry's ``part``. Positions are only computed for oversized conversations."""
    sizes = entries.groupBy("conversation").count()
    oversized = stored(
        sizes.filter(col("count") > messages_per_part).select("conversation")
    )
    first_part = lit(0).cast("long")
    if oversized.isEmpty():
        return entries.withColumn("part", first_part)

    single_part = salted_join(entries, oversized, ["conversation"], "left_anti")
    multi_part = salted_join(entries, oversized, ["conversation"], "left_semi")
    multi_part = multi_part.withColumn("message", col("entry.place.message"))
    entry_counts = multi_part.groupBy(*_MESSAGE_KEY).count()
    positions = with_exclusive_prefix_sum(
        entry_counts, "position", col("count"), [col("message")], ["conversation"]
    )
    parts = positions.select(
        *_MESSAGE_KEY, floor(col("position") / messages_per_part).alias("part")
    )
    return union_all(
        [
            single_part.withColumn("part", first_part),
            multi_part.join(parts, _MESSAGE_KEY),
        ]
    )


def _sort_topologically(calls: Column) -> Column:
    """Assign each call a ``step`` using Kahn's algorithm, flagging calls blocked by a cycle.

    Each call also gets an ``outside`` field listing its dependencies that are not in the message.
    """

    def build_state(resolved: Column, pending: Column, is_done: Column) -> Column:
        return struct(
            resolved.alias("placed"), pending.alias("waiting"), is_done.alias("is_done")
        )

    def resolve_next_layer(state: Column, _: Column) -> Column:
        def split_pending(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["depends_on"], pending_ids).eqNullSafe(True)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            blocked = F.filter(state["waiting"], is_blocked)
            return build_state(
                concat(state["placed"], ready), blocked, size(ready) == 0
            )

        return when(state["is_done"], state).otherwise(
            let(state["waiting"]["id"], split_pending)
        )

    def assign_steps(final_state: Column) -> Column:
        return transform(
            concat(final_state["placed"], final_state["waiting"]),
            lambda call, i: struct(
                *(
                    call[name].alias(name)
                    for name in ("id", "name", "arguments", "depends_on")
                ),
                (i + 1).alias("step"),
                (i >= size(final_state["placed"])).alias("is_stuck"),
                array_except(call["depends_on"], calls["id"]).alias("outside"),
            ),
        )

    initial_state = build_state(F.slice(calls, 1, 0), array_compact(calls), lit(False))
    return aggregate(calls, initial_state, resolve_next_layer, assign_steps)


def _validate_call_links(tool_messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Join every reference to a call id to the first call and the first result with that id.

    Sets ``answers`` to the matching call on the first result, and ``remark`` on invalid references.
    """
    results = tool_messages.select(
        *_MESSAGE_KEY, col("tool_call_id").alias("id"), lit(0).alias("step")
    )
    call_refs = calls.select(*_MESSAGE_KEY, "id", "step", "name")
    dependant = col("id").alias("dependant")
    dependencies = calls.select(
        *_MESSAGE_KEY, "step", dependant, explode("outside").alias("needed")
    )
    refs_by_kind = {
        "call": call_refs,
        "result": results,
        "need": dependencies.withColumnRenamed("needed", "id"),
    }
    refs = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in refs_by_kind.items()
    )
    refs = refs.dropna(subset="id")
    is_call, is_result, is_dependency = (col("kind") == kind for kind in refs_by_kind)

    message = col("message")
    first_call = col("call")
    first_result = col("answer")
    first_occurrences = refs.groupBy(*_CALL_KEY).agg(
        F.min(when(is_call, struct("message", "step", "name"))).alias("call"),
        F.min(when(is_result, message)).alias("answer"),
    )
    is_first = (first_call["message"] == message) & (first_call["step"] == col("step"))
    errors = labels_where(
        duplicate_id=is_call & ~is_first,
        no_result=is_call & is_first & first_result.isNull(),
        unknown_dependency=is_dependency
        & (first_call.isNull() | (first_call["message"] > message)),
        orphan_result=is_result & first_call.isNull(),
        duplicate_result=is_result & first_call.isNotNull() & (message != first_result),
    )
    matched_call = when(is_result & (message == first_result), first_call).alias(
        "answers"
    )
    joined = salted_join(refs, first_occurrences.hint("shuffle_hash"), _CALL_KEY)
    link_checks = joined.select(
        *_MESSAGE_KEY, matched_call, _build_remark(coalesce("dependant", "id"), errors)
    )
    return link_checks.dropna(how="all", subset=["answers", "remark"])


def _serialise_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Serialise each ``call`` to canonical JSON, with per-call validation errors in ``remark``."""
    parsed = col("parsed")
    errors = labels_where(
        missing_id=isnull("id"),
        dependency_cycle=col("is_stuck"),
        unknown_tool=isnull("parameters"),
        invalid_json=parsed.isNull(),
    )
    schema_errors = coalesce(violations(parsed, col("parameters")), array())
    dependencies = sort_array(array_distinct(array_compact("depends_on")))
    fields = struct(
        coalesce(parsed, col("arguments").cast("variant")).alias("arguments"),
        when(size(dependencies) > 0, dependencies).alias("depends_on"),
        "id",
        "name",
    )
    call = struct("step", to_json(fields, _IGNORE_NULLS_OPTIONS).alias("json")).alias(
        "call"
    )
    parsed_calls = _with_schemas(calls, tools).withColumn(
        "parsed", try_parse_json("arguments")
    )
    return parsed_calls.select(
        *_MESSAGE_KEY, call, _build_remark(col("id"), concat(errors, schema_errors))
    )


def _with_schemas(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Join each call to its tool's schema.

    A tool with no schema accepts any arguments. If it has several, the one sorting first is used.
    """
    schema = coalesce(F.min("parameters"), lit("{}")).alias("parameters")
    schemas = tools.groupBy("name").agg(schema)
    estimated_bytes = schemas.agg(
        F.sum(octet_length(concat("name", "parameters")) + 64)
    ).first()[0]
    if (estimated_bytes or 0) <= MAX_BROADCAST_SCHEMA_BYTES:
        return calls.join(broadcast(schemas), "name", "left")
    return salted_join(calls, schemas, ["name"], "left")


def _build_remark(call_id: Column, errors: Column) -> Column:
    """Build a struct of ``step`` and id-prefixed ``problems``, or null if there are no errors."""

    def to_struct(problems: Column) -> Column:
        return when(size(problems) > 0, struct("step", problems.alias("problems")))

    prefixed_errors = transform(errors, lambda error: concat_ws(": ", call_id, error))
    return let(prefixed_errors, to_struct).alias("remark")


def _reassemble_messages(
    tool_messages: DataFrame, calls: DataFrame, link_checks: DataFrame
) -> DataFrame:
    """Merge calls and link checks into one row per message, deduplicating before the shuffle."""
    base_fields = struct("role", "text", "tool_call_id").alias("head")
    combined = union_all(
        [tool_messages.select(*_MESSAGE_KEY, base_fields), calls, link_checks]
    )
    messages = combined.groupBy(*_MESSAGE_KEY).agg(
        *(first(name, ignorenulls=True).alias(name) for name in ("head", "answers")),
        sort_array(collect_set("call"))["json"].alias("calls"),
        flatten(sort_array(collect_set("remark"))["problems"]).alias("problems"),
    )
    return messages.select("*", "head.*").drop("head")


def _format_messages(messages: DataFrame) -> DataFrame:
    matched_call = col("answers")
    n_calls = coalesce(array_size("calls"), lit(0))
    sort_key = struct(
        coalesce(matched_call["message"], "message").alias("message"),
        coalesce(matched_call["step"], lit(0)).alias("step"),
    )
    orphan_errors = labels_where(
        orphan_result=(col("role") == "tool") & isnull("tool_call_id")
    )

    def append_tool_calls(base_json: Column) -> Column:
        fields_json = nullif(substr(base_json, lit(2), length(base_json) - 2), lit(""))
        calls_json = concat(lit('"tool_calls":['), array_join("calls", ","), lit("]"))
        return concat(lit("{"), concat_ws(",", fields_json, calls_json), lit("}"))

    fields = (
        col("text").alias("content"),
        matched_call["name"].alias("name"),
        "role",
        "tool_call_id",
    )
    base_json = to_json(struct(*fields), _IGNORE_NULLS_OPTIONS)
    return messages.select(
        "conversation.conv_id",
        "message.turn",
        sort_key.alias("place"),
        "role",
        n_calls.alias("n_calls"),
        concat(coalesce("problems", array()), orphan_errors).alias("problems"),
        when(n_calls > 0, let(base_json, append_tool_calls))
        .otherwise(base_json)
        .alias("json"),
    )
