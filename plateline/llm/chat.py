"""Bring chat records of different layouts into one list of turns, and format them for training.

A record's fingerprint is a hash of its nested field names. It selects a mapping, which only names the
fields that hold the turns, so a new layout needs one more line and no code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: a list of objects with a role and a text, or one field for each turn."""
    fields: str
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()


#: Field names as `schema_of_variant` lists them: in order of name, without types.
LAYOUTS = (
    Layout("messages[content,role]", "messages"),
    Layout("conversations[from,value]", "conversations", "from", "value"),
    Layout("prompt,response", parts=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("completion,prompt", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction,output", parts=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("input,instruction,output", parts=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of common chat templates. Inside texts a backslash after the first character disarms them.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"
_TURNS = "array<struct<role:string,text:string>>"


def field_paths(record: Column) -> Column:
    """The nested field names of a JSON text, such as `messages[content,role]`; null if it is not an object."""
    schema = F.schema_of_variant(F.try_parse_json(record))
    names = F.regexp_replace(schema, r": (?!OBJECT|ARRAY)[A-Z_]+(\([0-9, ]+\))?", "")
    names = F.regexp_replace(names, r": ARRAY<OBJECT<([^<>]*)>>", "[$1]")
    return F.when(schema.startswith("OBJECT<"), F.regexp_replace(F.regexp_extract(names, "^OBJECT<(.*)>$", 1), ", ", ","))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(paths)


def _turns(record: Column, layout: Layout) -> Column:
    if layout.turns:
        kind = f"struct<`{layout.turns}`: array<struct<`{layout.role}`: string, `{layout.text}`: string>>>"
        items = F.from_json(record, kind)[layout.turns]
        return F.transform(items, lambda t: F.struct(t[layout.role].alias("role"), F.coalesce(t[layout.text], F.lit("")).alias("text")))
    names = [n for _, fields in layout.parts for n in fields]
    row = F.from_json(record, "struct<" + ", ".join(f"`{n}`: string" for n in names) + ">")
    return F.array(*[F.struct(F.lit(role).alias("role"), F.array_join(F.filter(F.array(*[row[n] for n in fields]), lambda x: x != ""), "\n").alias("text"))
                     for role, fields in layout.parts])


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """`records` with a column `turns` (role, text in order) from the JSON in column `record`.

    Missing texts are empty, other names of the roles are translated, and an empty list is a record
    without turns. A record that is no JSON object or has an unknown layout gets null turns, so that it
    can be found and its layout added.
    """
    found = fingerprint(field_paths(F.col(record)))
    turns = F.lit(None).cast(_TURNS)
    for layout in layouts:
        turns = F.when(found == fingerprint(F.lit(layout.fields)), _turns(F.col(record), layout)).otherwise(turns)
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    named = F.transform(turns, lambda t: F.struct(F.coalesce(F.try_element_at(names, F.coalesce(t["role"], F.lit(""))), t["role"], F.lit("")).alias("role"),
                                                  t["text"].alias("text")))
    return records.withColumn("turns", named)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_turns(chats: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """`chats` with `formatted`, the turns as one text, and `loss_spans`, where the texts of `learned_role` stand in it.

    Spans are (start, length) in code points, from 0. Texts and roles cannot contain the template's marks,
    because control strings in them are escaped; `read_turns` restores them.
    """
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text"), (t["role"] == learned_role).alias("learned")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin, length = state["at"] + F.length(piece["head"]), F.length(piece["text"])
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + len(END)).alias("at"),
                        F.when(piece["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return (chats.withColumn("_pieces", pieces)
            .withColumn("formatted", F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END))), ""))
            .withColumn("loss_spans", F.aggregate("_pieces", start, add, lambda s: s["spans"])).drop("_pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text")))


def format_digest(records: DataFrame) -> DataFrame:
    """Per conversation (conv_id, record) what its formatted text and loss mask hold, read back from them."""
    chats = format_turns(canonical_turns(records))
    turns = read_turns(F.col("formatted"))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return (chats.withColumn("turns", turns).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
