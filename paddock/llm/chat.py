"""Chat formatting: conversations in any known layout to one training format.

Data sets store conversations as prompt and response, as instruction and output, or as a
list of messages, each with its own field names. A record's layout is recognised by its
fingerprint, a hash of its nested field paths; every fingerprint selects a declared
mapping from fields to turns. The turns are then written between markers, with the
assistant's texts marked for the training loss.

Texts may hold the markers themselves. An opening ``<|`` is written as ``<\\|``, and one
that already has backslashes gets one more, so nothing in a text can end a turn and every
text can be read back as it was.

All of it is column expressions; no Python runs on the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are read into typed columns and may have any length.
JSON = {"maxStringLen": str(2**31 - 1), "columnNameOfCorruptRecord": "_unreadable"}
STRING = r'[^"\\]*+(?:\\.[^"\\]*+)*+'  # what stands between the quotes of a JSON string

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"


@dataclass(frozen=True)
class Fields:
    """One turn per entry: a role and the fields whose texts make it up."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> str:
        return "OBJECT<" + ", ".join(sorted(name for _, names in self.turns for name in names)) + ">"

    def columns(self) -> dict[str, str]:
        return {name: "string" for _, names in self.turns for name in names}

    def read(self, record: Column) -> Column:
        def text(name: str) -> Column:
            return record[name]

        # An optional field that is null or empty adds no empty line.
        return F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws(
            "\n", text(names[0]), *[F.nullif(text(name), F.lit("")) for name in names[1:]]).alias("text"))
            for role, names in self.turns])


@dataclass(frozen=True)
class Messages:
    """A list of messages, each with a role field and a text field."""

    items: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)  # names used there to ours

    def paths(self) -> str:
        return f"OBJECT<{self.items}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"

    def columns(self) -> dict[str, str]:
        return {self.items: f"array<struct<`{self.role}`: string, `{self.text}`: string>>"}

    def read(self, record: Column) -> Column:
        def turn(message: Column) -> Column:
            role = message[self.role]
            for theirs, ours in self.roles.items():
                role = F.when(message[self.role] == theirs, ours).otherwise(role)
            return F.struct(role.alias("role"), message[self.text].alias("text"))

        return F.transform(record[self.items], turn)


LAYOUTS = {
    "prompt": Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    "completion": Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    "question": Fields((("user", ("question",)), ("assistant", ("answer",)))),
    "instruction": Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    "instruction with input": Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    "messages": Messages("messages", "role", "content"),
    "conversations": Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
}


def field_paths(record: Column) -> Column:
    """The nested field names of a JSON record, in name order and without their types.

    A variant holds limited text, so the strings are emptied first, all but the field
    names, and of equal objects in a row one is left.
    """
    names = F.regexp_replace(record, rf'(?s)"(?:({STRING})"(\s*+:)|{STRING}")', '"$1"$2')
    names = F.regexp_replace(names, r"(\{[^{}\[\]]*+\})(?:\s*+,\s*+\1)++", "$1")
    described = F.schema_of_variant(F.try_parse_json(names))
    return F.regexp_replace(described, r": [A-Z]+(\([0-9, ]+\))?(?=[,>])", "")


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` (array of role and text) to JSON records.

    A null role or text reads as empty. A record that is no JSON object, or whose fields
    match no layout, gets a null layout and no turns; it stays in the result, so unknown
    layouts can be counted and declared.
    """
    columns = {name: kind for mapping in LAYOUTS.values() for name, kind in mapping.columns().items()}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in {**columns, "_unreadable": "string"}.items())
    parsed = records.withColumn("_record", F.from_json(record, schema, JSON)).withColumn(
        "_fingerprint", F.when(F.col("_record._unreadable").isNull(), F.xxhash64(field_paths(F.col(record)))))
    layout, turns = F.lit(None).cast("string"), F.lit(None)
    for name, mapping in LAYOUTS.items():
        matches = F.col("_fingerprint") == F.xxhash64(F.lit(mapping.paths()))
        layout = F.when(matches, name).otherwise(layout)
        turns = F.when(matches, mapping.read(F.col("_record"))).otherwise(turns)
    blank = F.lit("")
    clean = F.transform(turns, lambda turn: F.struct(F.coalesce(turn["role"], blank).alias("role"),
                                                     F.coalesce(turn["text"], blank).alias("text")))
    empty = F.array().cast("array<struct<role: string, text: string>>")
    return parsed.withColumn("layout", layout).withColumn("turns", F.coalesce(clean, empty)) \
        .drop("_record", "_fingerprint")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_turns(df: DataFrame, turns: str = "turns") -> DataFrame:
    """Add ``formatted``, the training text, and ``segments``, its parts with their loss mask.

    ``segments`` is an array of ``text`` and ``in_loss`` that joined give ``formatted``.
    """
    def segments(turn: Column) -> Column:
        def part(text: Column, in_loss: Column) -> Column:
            return F.struct(text.alias("text"), in_loss.alias("in_loss"))

        head = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
        return F.array(part(head, F.lit(False)), part(escape(turn["text"]), turn["role"] == LEARNT_ROLE),
                       part(F.lit(END), F.lit(False)))

    return df.withColumn("segments", F.flatten(F.transform(turns, segments))) \
        .withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.length(role) + 2
        text = F.substring(part, start, F.length(part) - start - len(END) + 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def learnt_text(segments: Column | str) -> Column:
    """All text under the loss mask, as it was before."""
    learnt = F.filter(segments, lambda segment: segment["in_loss"])
    return F.array_join(F.transform(learnt, lambda segment: unescape(segment["text"])), "")


def format_conversations(records: DataFrame) -> DataFrame:
    """JSON records in any known layout to ``layout``, ``turns``, ``segments`` and ``formatted``."""
    return format_turns(canonical_turns(records))
