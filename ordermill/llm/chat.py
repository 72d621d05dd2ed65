"""Link tool calls with their results, and write conversations as canonical JSON.

A log has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Two roles have JSON as text:

    tool_call     {"id": "c2", "name": "search", "arguments": {...}, "depends_on": ["c1"]}
    tool_result   {"id": "c2", "content": ...}

Messages go by turn. Within a turn, speech comes first, and then the calls, each after the calls
that it depends on. A result follows its call directly, whenever it was logged. The JSON has sorted
keys and no spaces, so equal conversations give equal strings. Only built-in functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.json_schema import find_violations
from ordermill.llm.spread import salted_join
from ordermill.operators.joins import broadcast_if_small, union_all
from ordermill.operators.ordering import with_sequential_ids
from ordermill.storage.scratch import materialize

CALL, RESULT = "tool_call", "tool_result"

ENTRIES_PER_PART = 1000

# An entry is a message of speech, or a call with its result. These columns put them in order.
_SORT_COLUMNS = ["turn", "depth", "id", "json"]
_CALL_KEY = ["conversation", "id"]
_DEPENDENCY_KEY = ["conversation", "needs"]


def format_chats(
    log: DataFrame,
    tools: Mapping[str, Mapping],
    entries_per_part: int = ENTRIES_PER_PART,
) -> DataFrame:
    """For each ``conv_id`` and ``part``: ``n_messages``, ``n_calls``, ``problems`` and ``json``.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. ``problems`` lists what is
    wrong, and is empty for a conversation that is fit for training. Nothing is dropped for it.

    A conversation has one part, 0, unless it has more than ``entries_per_part`` entries. Repeated
    rows count once. Rows without ``conv_id`` form one conversation, rows without ``turn`` come
    first, and ties go by identifier and then by content. A null text is empty.
    """
    rows = log.select(
        # In a struct, a null id equals itself in joins.
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parsed = F.when(F.col("role").isin(CALL, RESULT), F.try_parse_json("text"))
    rows = rows.withColumn("id", F.try_variant_get(parsed, "$.id", "string"))
    events = materialize(
        rows.filter("id is not null").withColumn("text", F.to_json(parsed)).distinct()
    )
    entries = union_all(
        [
            _build_message_entries(rows.filter("id is null")),
            _join_calls_to_results(events, tools),
        ]
    )
    parts = _assign_parts(entries, log, entries_per_part)
    listed = F.array_sort(
        F.collect_set(F.struct(*_SORT_COLUMNS, "messages", "calls", "problems"))
    )
    return (
        parts.groupBy("conversation", "part")
        .agg(listed.alias("entries"))
        .selectExpr(
            "conversation.conv_id",
            "part",
            "aggregate(entries.messages, 0L, (total, n) -> total + n) as n_messages",
            "aggregate(entries.calls, 0L, (total, n) -> total + n) as n_calls",
            "array_sort(array_distinct(flatten(entries.problems))) as problems",
            """concat('{"messages":[', array_join(entries.json, ','), ']}') as json""",
        )
    )


def _sorted_struct(**members: Column) -> Column:
    return F.struct(*(members[name].alias(name) for name in sorted(members)))


def _to_json(**members: Column) -> Column:
    return F.to_json(_sorted_struct(**members), {"ignoreNullFields": "false"})


def _list_problems(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(met, name) for name, met in conditions.items()))
    )


def _build_message_entries(rows: DataFrame) -> DataFrame:
    """Rows that are no tool events, or that can't be read as such, as they were logged."""
    role = F.col("role")
    problems = {
        "missing role": role.isNull(),
        "missing turn": F.isnull("turn"),
        "unreadable tool message": role.isin(CALL, RESULT),
    }
    return rows.select(
        *_CALL_KEY,
        "turn",
        F.lit(-1).alias("depth"),
        _to_json(content=F.col("text"), role=role).alias("json"),
        F.lit(1).alias("messages"),
        F.lit(0).alias("calls"),
        _list_problems(problems).alias("problems"),
    )


def _join_calls_to_results(
    events: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Each call with its result. Of several with one identifier, the earliest are linked."""
    event = F.struct("turn", "text")
    firsts = materialize(
        events.groupBy(*_CALL_KEY, "role").agg(
            F.min(event).alias("event"), F.count("*").alias("uses")
        )
    )
    calls, results = (
        firsts.filter(F.col("role") == role).select(
            *_CALL_KEY, F.col("event").alias(name)
        )
        for role, name in ((CALL, "call"), (RESULT, "result"))
    )
    linked = calls.join(results.hint("shuffle_hash"), _CALL_KEY, "full")
    linked = linked.join(_sort_calls_topologically(calls), _CALL_KEY, "left")
    repeated = firsts.filter("uses > 1")
    suspects = events.limit(0) if repeated.isEmpty() else events
    extra = salted_join(suspects, repeated, [*_CALL_KEY, "role"], "inner")
    extra = extra.filter(event != F.col("event")).select(
        *_CALL_KEY,
        F.when(F.col("role") == CALL, event).alias("call"),
        F.when(F.col("role") == RESULT, event).alias("result"),
        F.lit(True).alias("repeated"),
    )
    return _serialise_exchanges(
        linked.unionByName(extra, allowMissingColumns=True), tools
    )


def _sort_calls_topologically(calls: DataFrame) -> DataFrame:
    """For calls with dependencies: the ``depth`` among those of their turn, ``cyclic``, ``unmet``.

    This is Kahn's algorithm, one layer of all conversations at a time. It takes as many passes as
    the longest chain within one turn has calls; dependencies on earlier turns need none.
    """
    needed = F.try_variant_get(
        F.parse_json("call.text"), "$.depends_on", "array<string>"
    )
    wanted = calls.select(*_CALL_KEY, "call.turn", F.explode(needed).alias("needs"))
    offered = calls.selectExpr("conversation", "id as needs", "struct(call.turn) as at")
    edges = materialize(
        salted_join(wanted, offered, _DEPENDENCY_KEY, "left").selectExpr(
            *_CALL_KEY,
            "needs",
            "at = struct(turn) as waits",
            "at is null or at > struct(turn) as unmet",
        )
    )
    marks = [edges.selectExpr(*_CALL_KEY, "0L as depth", "false as cyclic", "unmet")]
    waiting = edges.filter("waits")
    count, before = waiting.count(), None
    while count:
        layer = f"{len(marks)}L as depth", f"{count == before} as cyclic"
        marks.append(waiting.selectExpr(*_CALL_KEY, *layer, "unmet"))
        if count == before:
            break
        blocked = waiting.selectExpr("conversation", "id as needs").distinct()
        waiting = materialize(
            salted_join(waiting, blocked, _DEPENDENCY_KEY, "left_semi")
        )
        count, before = waiting.count(), count
    greatest = (F.max(name).alias(name) for name in ("depth", "cyclic", "unmet"))
    return union_all(marks).groupBy(_CALL_KEY).agg(*greatest)


def _serialise_exchanges(
    exchanges: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    given = F.variant_get(F.parse_json("call.text"), "$.arguments", "variant")
    # Many logs hold the arguments as a string of JSON.
    unwrapped = F.when(
        F.to_json(given).startswith('"{'), F.try_parse_json(given.cast("string"))
    )
    parsed = exchanges.withColumns(
        {
            "name": F.try_variant_get(F.parse_json("call.text"), "$.name", "string"),
            "arguments": F.coalesce(unwrapped, given, F.parse_json(F.lit("{}"))),
            "content": F.variant_get(
                F.parse_json("result.text"), "$.content", "variant"
            ),
        }
    )
    name = F.col("name")
    arguments = F.col("arguments")
    call_id = F.col("id")
    called = F.isnotnull("call")
    answered = F.isnotnull("result")
    single = F.isnull("repeated")
    call = _sorted_struct(arguments=arguments, id=call_id, name=name)
    messages = (
        F.when(called, _to_json(role=F.lit("assistant"), tool_calls=F.array(call))),
        F.when(
            answered,
            _to_json(
                content=F.col("content"), role=F.lit("tool"), tool_call_id=call_id
            ),
        ),
    )
    turn = F.coalesce("call", "result")["turn"]
    problems = {
        "missing turn": turn.isNull(),
        "repeated identifier": ~single,
        "call without result": single & ~answered,
        "result without call": single & ~called,
        "unknown tool": called & ~F.coalesce(name.isin(list(tools)), F.lit(False)),
        "unmet dependency": F.col("unmet"),
        "dependency cycle": F.col("cyclic"),
    }
    by_tool = (
        F.when(name == tool, find_violations(arguments, tools[tool], tool))
        for tool in tools
    )
    return parsed.select(
        *_CALL_KEY,
        turn.alias("turn"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.concat_ws(",", *messages).alias("json"),
        (called.cast("int") + answered.cast("int")).alias("messages"),
        called.cast("int").alias("calls"),
        F.concat(_list_problems(problems), F.coalesce(*by_tool, F.array())).alias(
            "problems"
        ),
    )


def _assign_parts(entries: DataFrame, log: DataFrame, size: int) -> DataFrame:
    """Add ``part``. Only conversations too long for one task need their entries numbered."""
    lengths = log.groupBy(F.struct("conv_id").alias("conversation")).count()
    long = materialize(lengths.filter(F.col("count") > size).select("conversation"))
    if not (count := long.count()):
        return entries.withColumn("part", F.lit(0))
    long = broadcast_if_small(long, count)
    short = entries.join(long, "conversation", "left_anti").withColumn("part", F.lit(0))
    numbered = with_sequential_ids(
        entries.join(long, "conversation").distinct(),
        ["conversation", *_SORT_COLUMNS],
        "place",
        0,
    )
    firsts = numbered.groupBy("conversation").agg(F.min("place").alias("first"))
    cut = numbered.join(broadcast_if_small(firsts, count), "conversation")
    return short.unionByName(
        cut.withColumn("part", F.expr(f"int((place - first) div {size:d})")).drop(
            "place", "first"
        )
    )
