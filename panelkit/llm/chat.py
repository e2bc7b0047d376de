"""Chat records of many layouts, turned into turns and into training text with a loss mask.

A record is JSON.  Its nested field paths are hashed, and the hash picks a
mapping that says where that layout keeps its turns.  Everything here is
DataFrame and SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where one kind of record keeps its turns.

    Either ``turns`` lists roles with the field that holds their text, or
    ``messages`` names a list of objects with the fields ``role`` and ``text``.
    ``roles`` renames roles.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """The field paths that a record of this layout has."""
        if self.messages:
            return [self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"]
        return [path for _, path in self.turns]

    def read(self, record: Column) -> Column:
        if not self.messages:
            parts = [F.struct(F.lit(role).alias("role"), F.try_variant_get(record, f"$.{path}", "string").alias("text")) for role, path in self.turns]
            return F.array(*parts).cast(TURNS)
        listed = F.try_variant_get(record, f"$.{self.messages}", f"array<struct<`{self.role}`: string, `{self.text}`: string>>")
        names = F.create_map(*[F.lit(x) for pair in self.roles.items() for x in pair]) if self.roles else None

        def turn(message: Column) -> Column:
            role = message[self.role]
            return F.struct((role if names is None else F.coalesce(names[role], role)).alias("role"), message[self.text].alias("text"))

        return F.transform(listed, turn).cast(TURNS)


LAYOUTS = (
    Layout("messages", messages="messages", role="role", text="content"),
    Layout("conversations", messages="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", turns=(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt with system", turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", turns=(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", turns=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def field_paths(record: Column) -> Column:
    """All field paths of a variant, such as ``messages[].role``; those of a list are the paths of all its elements."""
    marks = F.regexp_extract_all(F.schema_of_variant(record), F.lit(r"(`(?:[^`]|``)*`|[^\s<>,`]+)(?=: )|ARRAY<|OBJECT<|>"), F.lit(0))
    # ``above`` holds the prefixes of the lists and objects around the current place.
    empty = F.expr("named_struct('here', '', 'above', cast(array() as array<string>), 'paths', cast(array() as array<string>))")

    def step(s: Column, mark: Column) -> Column:
        def state(here: Column, above: Column, paths: Column) -> Column:
            return F.struct(here.alias("here"), above.alias("above"), paths.alias("paths"))

        inside = F.when(mark == "ARRAY<", F.concat(s["here"], F.lit("[]"))).otherwise(F.when(s["here"] == "", "").otherwise(F.concat(s["here"], F.lit("."))))
        named = F.concat(F.element_at(s["above"], -1), mark)
        return (
            F.when(mark.isin("ARRAY<", "OBJECT<"), state(inside, F.concat(s["above"], F.array(inside)), s["paths"]))
            .when(mark == ">", state(s["here"], F.slice(s["above"], F.lit(1), F.size(s["above"]) - 1), s["paths"]))
            .otherwise(state(named, s["above"], F.concat(s["paths"], F.array(named))))
        )

    return F.aggregate(marks, empty, step, lambda s: s["paths"])


def fingerprint(paths: Column) -> Column:
    """Hash of a set of field paths, in whatever order."""
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"))


def read_turns(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` and ``turns``, the record's turns as ``array<struct<role, text>>``.

    Fields that no layout uses don't matter.  A record that isn't JSON or has no
    known layout gets nulls.  Null roles and texts become empty.
    """
    known = F.array(*[F.lit(p) for p in sorted({p for x in layouts for p in x.paths()})])
    parsed = F.try_parse_json(record_col)
    found = records.select("*", parsed.alias("_record")).withColumn("_shape", fingerprint(F.array_intersect(field_paths(F.col("_record")), known)))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for x in layouts:
        fits = F.col("_shape") == fingerprint(F.array(*[F.lit(p) for p in x.paths()]))
        name, turns = F.when(fits, x.name).otherwise(name), F.when(fits, x.read(F.col("_record"))).otherwise(turns)
    full = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return found.withColumns({"layout": name, "turns": full}).drop("_record", "_shape")


#: Strings with a meaning in formatted text; inside texts and roles they get one more backslash after the bracket.
_CONTROL = r"/?(?:s|INST|ROLE|TEXT)[>\]]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


def format_turns(turns: str) -> Column:
    """Formatted text of an array of turns as ``array<struct<text, loss>>``; joined, the pieces are the whole text.

    A user's turn is ``[INST] ... [/INST]``, an assistant's ends with ``</s>``, and any other is
    ``[ROLE] role [TEXT] ... [/TEXT]``.  ``loss`` marks what a model learns to
    write: the assistants' texts, without any marker.
    """

    def pieces(turn: Column) -> Column:
        def of(before: Column, after: str, loss: bool) -> Column:
            parts = ((before, False), (escape(turn["text"]), loss), (F.lit(after), False))
            return F.array(*[F.struct(text.alias("text"), F.lit(flag).alias("loss")) for text, flag in parts])

        other = F.concat(F.lit("[ROLE] "), escape(turn["role"]), F.lit(" [TEXT] "))
        return (
            F.when(turn["role"] == "user", of(F.lit("[INST] "), " [/INST]", False))
            .when(turn["role"] == "assistant", of(F.lit(""), "</s>", True))
            .otherwise(of(other, " [/TEXT]", False))
        )

    return F.flatten(F.transform(turns, pieces))


def formatted_text(pieces: str) -> Column:
    return F.array_join(F.col(pieces)["text"], "")


def learned_text(pieces: str) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return unescape(F.array_join(F.filter(pieces, lambda p: p["loss"])["text"], ""))


def parse_turns(text: str) -> Column:
    """The turns of a formatted text: the inverse of :func:`format_turns`."""

    def turn(part: Column) -> Column:
        def of(role: Column, words: Column) -> Column:
            return F.struct(role.alias("role"), unescape(words).alias("text"))

        def within(before: Column | int, after: int) -> Column:
            return F.substring(part, before + 1, F.length(part) - before - after)

        mark = F.instr(part, F.lit(" [TEXT] "))
        return (
            F.when(part.startswith("[INST] "), of(F.lit("user"), within(F.lit(7), 8)))
            .when(part.startswith("[ROLE] "), of(unescape(F.substring(part, F.lit(8), mark - 8)), within(mark + 7, 8)))
            .otherwise(of(F.lit("assistant"), within(F.lit(0), 4)))
        )

    parts = F.split(text, r"(?<=\[/INST\]|</s>|\[/TEXT\])")
    return F.transform(F.filter(parts, lambda p: p != ""), turn)
