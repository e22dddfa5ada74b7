"""Tool calls in chats: linked to their results, ordered, validated and serialised.

A message may make calls, and a message of role ``tool`` answers the call it
names. The tools that a chat offers, with their parameters, stand in its system
messages. An argument that is ``$`` and the id of a call of the same chat stands
for that call's result. Ids may be used again: an answer or an argument means the
latest call with its id before it.

A result can be used only after it is known, so an argument that names no
earlier call but a later one, or its own, is an error. The order of the calls in the
chat is therefore also their topological order: every call comes after all calls whose
results it uses.

Only built-in expressions run here. No chat is gathered in one place; only the
places of one id in a chat are, without their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.llm.common import named, stored
from pricegrid.operators.positions import positions_in_order

# Parameter types, and how Spark names the types of the JSON values that fit.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT",
         "boolean": "BOOLEAN"}
# A position behind all calls of a message.
_END = 2**31 - 1


def calls_of(messages: DataFrame) -> DataFrame:
    """One row per call: its turn, position in the message, and step in the chat from 1."""
    calls = (messages.select("chat", "turn", F.posexplode("calls").alias("position", "call"))
             .select("chat", "turn", "position", "call.call_id", "call.tool", "call.arguments",
                     F.monotonically_increasing_id().alias("number")))
    return stored(positions_in_order(calls, ["chat"], ["turn", "position", "number"], "step"),
                  "tool-calls")


def offered_tools(messages: DataFrame) -> DataFrame:
    """The different parameters of the tools that each chat offers, in one array."""
    parameters = messages.select("chat", F.explode("tools").alias("offered")).distinct()
    return parameters.groupBy("chat").agg(F.collect_list("offered").alias("offered"))


def calls_meant(asked: DataFrame, calls: DataFrame) -> DataFrame:
    """The call that each id in ``asked`` (asker, chat, call_id, turn, position) means.

    That is the latest call before this turn and position. Returns asker, turn and number
    (of the call), the latter null if all calls with the id come later. Ids that
    no call of the chat has give no row.
    """
    none, places = F.lit(None).cast("long"), ["chat", "call_id", "turn", "position"]
    events = (calls.select(*places, "number", none.alias("asker"))
              .unionByName(asked.select(*places, none.alias("number"), "asker"))
              .where("call_id is not null"))
    one_id = Window.partitionBy("chat", "call_id")
    # At the same place the asker comes first, so that no call means itself.
    so_far = (one_id.orderBy("turn", "position", F.col("number").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("latest", F.last("number", ignorenulls=True).over(so_far))
            .withColumn("exists", F.max("number").over(one_id).isNotNull())
            .where("asker is not null and exists")
            .select("asker", "turn", F.col("latest").alias("number")))


def answers_to(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """All answers with the number of their call.

    Of several answers to a call the first one has the number; the others are
    marked as ``spare``. Answers without a call have negative numbers of their own,
    so that a join deals them out evenly.
    """
    answers = stored(messages.where("role = 'tool'").select(
        F.monotonically_increasing_id().alias("asker"), "chat", F.col("answered_call").alias("call_id"),
        "turn", F.col("text").alias("result")), "tool-results")
    meant = stored(calls_meant(answers.withColumn("position", F.lit(_END)), calls)
                   .where("number is not null"), "answered-calls")
    first = (meant.groupBy("number").agg(F.min(F.struct("turn", "asker")).alias("first"))
             .select("number", "first.asker"))
    return (answers.join(meant.select("asker", F.lit(True).alias("known")), "asker", "left")
            .join(first, "asker", "left")
            .select(F.coalesce("number", -1 - F.col("asker")).alias("number"),
                    F.col("chat").alias("answer_chat"), F.col("call_id").alias("answer_id"),
                    F.col("turn").alias("result_turn"), "result",
                    (F.col("known") & F.col("number").isNull()).alias("spare")))


def references(calls: DataFrame) -> DataFrame:
    """The arguments of each call that stand for results: known ones and later ones.

    Returns number, and the parameters' names in ``results`` and ``later``.
    """
    asked = (calls.select("number", "chat", "turn", "position", F.explode("values"))
             .select("number", "chat", "turn", "position", "key",
                     F.try_variant_get("value", "$", "string").alias("text"))
             .where("text like '$%'")
             .select(F.struct("number", "key").alias("asker"), "chat",
                     F.expr("substring(text, 2)").alias("call_id"), "turn", "position"))
    # Askers are numbers in the search, so each argument gets one.
    asked = stored(asked.withColumn("argument", F.col("asker"))
                   .withColumn("asker", F.monotonically_increasing_id()), "call-references")
    found = (calls_meant(asked, calls).select("asker", F.col("number").isNull().alias("is_later"))
             .join(asked.select("asker", "argument.*"), "asker"))
    return found.groupBy("number").agg(
        F.collect_list(F.when(~F.col("is_later"), F.col("key"))).alias("results"),
        F.collect_list(F.when(F.col("is_later"), F.col("key"))).alias("later"))


def _argument_errors() -> str:
    """SQL for what is wrong with a call's arguments, as an array of texts."""
    kind = " ".join(f"when '{name}' then '^({kinds})'" for name, kinds in TYPES.items())
    return f"""
        case when values is null then array('arguments are no object')
             when coalesce(size(wanted), 0) <= 0 then array('unknown tool')
             else concat(
                transform(filter(wanted, w -> w.required and not map_contains_key(values, w.parameter)),
                          w -> concat('missing ', w.parameter)),
                transform(filter(wanted, w -> map_contains_key(values, w.parameter)
                                              and not array_contains(results, w.parameter)
                                              and not array_contains(later, w.parameter)
                                              and not coalesce(schema_of_variant(values[w.parameter])
                                                               rlike (case w.type {kind} end), false)),
                          w -> concat(w.parameter, ' is no ', w.type)),
                transform(later, k -> concat(k, ' uses a later result')),
                transform(filter(map_keys(values), k -> not exists(wanted, w -> w.parameter = k)),
                          k -> concat('unexpected ', k))) end"""


def link_calls(messages: DataFrame, chat_col: str = "chat_id") -> DataFrame:
    """One row for each call and each answer that belongs to no call or repeats another.

    ``messages`` has the chat's id, turn, role, text, tools (array of tool,
    parameter, type, required), calls (array of call_id, tool, arguments) and
    answered_call. Returns chat_id, call_id, turn, position (in the message),
    step (in the chat, a topological order), result_turn, tool, errors (sorted) and json:
    call and result with sorted keys and no spaces. Errors name what is wrong
    with the arguments, a missing result or call, a further result, and an id
    used for several calls. A call without an id is linked to no result.
    Arguments that only look like references are ordinary values.
    """
    rows = messages.select(F.struct(named(chat_col).alias("id")).alias("chat"), "turn", "role", "text",
                           "tools", "calls", "answered_call")
    calls = calls_of(rows).withColumn("values", F.expr(
        "if(schema_of_variant(try_parse_json(arguments)) like 'OBJECT%', "
        "from_json(arguments, 'map<string, variant>'), null)"))
    times = (calls.where("call_id is not null").groupBy("chat", "call_id")
             .agg(F.count("*").alias("times")))
    none = "cast(array() as array<string>)"
    checked = (calls.join(offered_tools(rows), "chat", "left").join(references(calls), "number", "left")
               .join(times, ["chat", "call_id"], "left")
               .withColumn("wanted", F.expr("filter(offered, o -> o.tool = tool)"))
               .withColumn("results", F.expr(f"coalesce(results, {none})"))
               .withColumn("later", F.expr(f"coalesce(later, {none})"))
               .select("number", "chat", "call_id", "turn", "position", "step", "tool", "arguments",
                       "times", F.expr(_argument_errors()).alias("wrong")))
    linked = checked.join(answers_to(rows, calls), "number", "full")
    called = F.col("step").isNotNull()
    errors = F.concat(
        F.when(called, F.col("wrong"))
        .otherwise(F.array(F.when(F.col("spare"), "repeated result").otherwise("no call"))),
        F.array_compact(F.array(F.when(F.col("result_turn").isNull() & called, F.lit("no result")),
                                F.when(F.col("times") > 1, F.lit("repeated id")))))
    call_id = F.coalesce("call_id", "answer_id")
    json = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), call_id.alias("id"),
                              "result", "tool"))
    return linked.select(F.coalesce("chat.id", "answer_chat.id").alias("chat_id"),
                         call_id.alias("call_id"), "turn", "position", "step", "result_turn", "tool",
                         F.array_sort(errors).alias("errors"), json.alias("json"))
