"""Bring chat records of any known layout into one form and format them for training.

Every record is hashed by its nested field paths, and the hash selects a declarative
mapping from the record's fields to turns of (role, text). A new layout needs a new entry
in ``LAYOUTS``, not new code. The template then marks each turn and keeps text under the
loss mask apart from everything else.

Control strings inside a text are escaped by one backslash after their first character,
which is undone by removing it; a text that already holds such a backslash gets another.

Null texts and roles count as empty. Turns are in order of ``turn``, then of role and
text, so repeated rows stay and stand together. A record of an unknown layout gives a
conversation without turns whose ``layouts`` names the record's field paths. Other columns
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Field paths of a record to the turns it holds: (role, path of the text) for single fields,
#: or (list path, role field, text field) for a list of messages; "" is the record itself.
LAYOUTS = {
    "role,text,turn": [("", "role", "text")],
    "messages[].content,messages[].role": [("messages", "role", "content")],
    "conversations[].from,conversations[].value": [("conversations", "from", "value")],
    "completion,prompt": [("user", "prompt"), ("assistant", "completion")],
    "prompt,response": [("user", "prompt"), ("assistant", "response")],
    "instruction,output": [("user", "instruction"), ("assistant", "output")],
    "input,instruction,output": [("user", "instruction"), ("user", "input"), ("assistant", "output")],
}
#: Other names of the two speakers.
ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Rests of control strings after their first character, of this template and of others.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def field_paths(record: Column) -> Column:
    """Sorted leaf paths of a variant record, at most two levels deep: ``a,b[].c``."""
    shape = F.schema_of_variant(record)
    inside = r"(\w+): ARRAY<OBJECT<([^<>]*)>>"
    lists = F.transform(F.regexp_extract_all(shape, F.lit(inside), F.lit(0)), lambda x: F.array_join(F.transform(
        F.regexp_extract_all(F.regexp_extract(x, inside, 2), F.lit(r"(\w+): "), F.lit(1)),
        lambda y: F.concat(F.regexp_extract(x, inside, 1), F.lit("[]."), y)), ","))
    plain = F.regexp_extract_all(F.regexp_replace(shape, inside, ""), F.lit(r"(\w+): "), F.lit(1))
    return F.array_join(F.array_sort(F.concat(plain, lists)), ",")


def _turn(role: Column, text: Column) -> Column:
    known = F.coalesce(role, F.lit(""))
    for other, name in ROLES.items():
        known = F.when(known == other, name).otherwise(known)
    return F.struct(known.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _message(get, role: str, text: str):
    return lambda x: _turn(get(x, role), get(x, text))


def _mapped(record: Column, layout: list[tuple[str, ...]]) -> Column:
    """The declarative mapping as an expression: an array of turns."""
    get = lambda value, path: F.try_variant_get(value, f"$.{path}", "string")
    parts = []
    for step in layout:
        if len(step) == 2:
            parts.append(F.array(_turn(F.lit(step[0]), get(record, step[1]))))
        elif not step[0]:
            parts.append(F.array(_turn(get(record, step[1]), get(record, step[2]))))
        else:
            listed = F.try_variant_get(record, f"$.{step[0]}", "array<variant>")
            parts.append(F.transform(listed, _message(get, step[1], step[2])))
    return F.concat(*parts)


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` (conv_id, turn, record as variant) with layout, fingerprint and turns.

    ``layout`` is null where a mapping was found and else names the unknown field paths.
    """
    named = records.withColumn("paths", field_paths(F.col("record")))
    hashed = named.withColumn("fingerprint", F.xxhash64("paths"))
    turns = None
    for paths, layout in LAYOUTS.items():
        chosen = F.col("fingerprint") == F.xxhash64(F.lit(paths))
        mapped = _mapped(F.col("record"), layout)
        turns = F.when(chosen, mapped) if turns is None else turns.when(chosen, mapped)
    return hashed.select("conv_id", "turn", "fingerprint", turns.alias("turns"),
                         F.when(turns.isNull(), F.col("paths")).alias("layout"))


def row_records(rows: DataFrame) -> DataFrame:
    """Table rows of one turn each (conv_id, turn, role, text) as records."""
    return rows.select("conv_id", "turn", F.to_variant_object(F.struct("turn", "role", "text")).alias("record"))


def formatted_chats(records: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted, segments, layouts.

    ``segments`` are the pieces of ``formatted`` in order, each with whether it counts for
    the loss: an assistant's text does, and nothing else.
    """
    turns = canonical_turns(records)
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "turns"))).alias("parts"),
        F.collect_set("layout").alias("layouts"))
    flat = F.flatten(F.transform("parts", lambda p: F.coalesce(
        p["turns"], F.array().cast("array<struct<role:string,text:string>>"))))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform(flat, lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
        segment(escape(t["text"]), t["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)))))
    return (grouped.select("conv_id", "layouts", segments.alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "segments", "layouts"))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back from its text alone."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        unescape(F.substring_index(F.substring(x, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescape(F.substring_index(x, TEXT, -1)).alias("text")))


def read_back(chats: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, taken from the output itself."""
    turns = parsed_turns(F.col("formatted"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (chats.select("conv_id", turns.alias("turns"), loss.alias("loss"), "formatted")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
