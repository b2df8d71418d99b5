"""Chat records of different layouts as canonical turns, and as training text.

A record is JSON.  Its nested field paths are hashed into a fingerprint, which
selects a declarative mapping from that layout to turns.  New layouts need a
line in LAYOUTS, not code.  All work is built-in expressions.

Variants are limited in size, and so are their strings.  Of a record that may be
too long for one, only the structure is parsed so; its texts are read by type.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
#: Bytes of the longest record that surely fits a variant: the longest string its parser takes.
VARIANT_BYTES = 20_000_000


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout, the SQL types of its fields, and SQL over ``{field}`` that gives its turns."""

    name: str
    paths: str
    fields: dict[str, str]
    turns: str

    def parsed_turns(self) -> Column:
        """The turns of ``record``, a variant."""
        return F.expr(self.turns.format(**{f: f"variant_get(record, '$.{f}', '{t}')" for f, t in self.fields.items()}))

    def long_turns(self) -> Column:
        """The turns of ``json``, a text of any length."""
        return F.expr(self.turns.format(**{
            f: f"from_json(json, '`{f}` {t}', map('maxStringLen', '{2**31 - 1}')).`{f}`" for f, t in self.fields.items()}))

    @property
    def fingerprint(self) -> str:
        return sha256(self.paths.encode()).hexdigest()


def _messages(field: str, role: str, text: str) -> Layout:
    """A list of turns under ``field``."""
    names = ", ".join(sorted([role, text]))
    return Layout(f"{field} of {role} and {text}", f"<{field}: ARRAY<<{names}>>>",
                  {field: f"array<struct<`{role}`: string, `{text}`: string>>"},
                  f"transform({{{field}}}, m -> struct(CASE m.`{role}` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
                  f"ELSE m.`{role}` END AS role, m.`{text}` AS text))")


def _exchange(question: str, answer: str, system: str | None = None) -> Layout:
    """A question, its answer, and perhaps what the system is told first."""
    roles = [*([("system", system)] if system else []), ("user", question), ("assistant", answer)]
    turns = ", ".join(f"struct('{role}' AS role, {{{f}}} AS text)" for role, f in roles)
    return Layout(" and ".join(f for _, f in roles), f"<{', '.join(sorted(f for _, f in roles))}>",
                  {f: "string" for _, f in roles}, f"array({turns})")


LAYOUTS = (
    _messages("messages", "role", "content"),
    _messages("conversations", "from", "value"),
    _exchange("prompt", "response"),
    _exchange("prompt", "completion"),
    _exchange("question", "answer"),
    _exchange("prompt", "response", "system"),
    _exchange("instruction", "output"),
    Layout("instruction with input", "<input, instruction, output>",
           {"instruction": "string", "input": "string", "output": "string"},
           "array(struct('user' AS role, concat_ws('\\n\\n', {instruction}, nullif({input}, '')) AS text), "
           "struct('assistant' AS role, {output} AS text))"),
)

#: Strings that steer a model or the reader of this template.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|", "|>")
TURN_END = "</s>\n"


def field_paths(record: Column) -> Column:
    """The nested field paths of a parsed record, without the types of plain values."""
    kinds = F.schema_of_variant(record)
    return F.regexp_replace(F.regexp_replace(kinds, r": (?!OBJECT<|ARRAY<)[A-Z]+(\(\d+, ?\d+\))?", ""), "OBJECT<", "<")


def without_texts(json: Column) -> Column:
    """JSON with its string values emptied; from the first string on that is no valid JSON, all stays."""
    # All repeats are possessive: others take stack for each escape in a string.
    string = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
    return F.regexp_replace(json, rf'\G([^"]*+(?:{string}\s*+:[^"]*+)*+){string}', '$1""')


def canonical_turns(records: DataFrame, id_col: str = "id", record_col: str = "record",
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns (role, text) of each JSON record.

    Returns per row: the id, ``fingerprint`` (of the record's field paths),
    ``layout`` (the mapping it selects) and ``turns``.  Layout and turns are null
    where no mapping fits or the record is no JSON; null roles and texts are empty.
    """
    long = F.octet_length("json") > VARIANT_BYTES
    parsed = records.select(F.col(id_col).alias("id"), F.col(record_col).alias("json")).withColumn(
        "record", F.try_parse_json(F.when(long, without_texts(F.col("json"))).otherwise(F.col("json")))).withColumn(
        "fingerprint", F.sha2(field_paths(F.col("record")), 256))
    name, turns, long_turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS), F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        fits = F.col("fingerprint") == layout.fingerprint
        name = F.when(fits, F.lit(layout.name)).otherwise(name)
        turns = F.when(fits, layout.parsed_turns().cast(TURNS)).otherwise(turns)
        long_turns = F.when(fits, layout.long_turns().cast(TURNS)).otherwise(long_turns)
    turns = F.when(long, long_turns).otherwise(turns)
    whole = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                  F.coalesce(t["text"], F.lit("")).alias("text")))
    return parsed.select(F.col("id").alias(id_col), "fingerprint", name.alias("layout"), whole.alias("turns"))


def escaped(text: Column) -> Column:
    """Break control strings with a backslash after their first character, and double backslashes."""
    ahead = "|".join(f"{_quoted(c[0])}(?={_quoted(c[1:])})" for c in CONTROL)
    return F.regexp_replace(text, rf"(\\|{ahead})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[|])\\", "$1")


def _quoted(text: str) -> str:
    return rf"\Q{text}\E"


def formatted(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, the training text of ``turns``, and ``loss``, its mask.

    A turn is ``<|role|>``, a line feed, the escaped text and TURN_END.  The mask
    has for each turn how many characters of it to skip and how many then count
    for the loss: the texts of the assistant.
    """
    def turn(t: Column) -> Column:
        return F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>\n"), escaped(t["text"]), F.lit(TURN_END))

    def mask(t: Column) -> Column:
        size = F.when(t["role"] == "assistant", F.length(escaped(t["text"]))).otherwise(0)
        return F.struct((F.length(escaped(t["role"])) + 5).alias("skip"), size.alias("take"))

    return turns.withColumns({"formatted": F.array_join(F.transform("turns", turn), ""),
                              "loss": F.transform("turns", mask)})


def read_back(texts: DataFrame) -> DataFrame:
    """Add ``turns`` and ``loss_text`` (what the mask covers) as read from ``formatted`` and ``loss``."""
    pieces = F.split("formatted", _quoted(TURN_END), -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last end

    def turn(piece: Column) -> Column:
        head = F.instr(piece, "|>")
        return F.struct(unescaped(F.substring(piece, F.lit(3), head - 3)).alias("role"),
                        unescaped(F.substring(piece, head + 3, F.length(piece))).alias("text"))

    under = F.zip_with(pieces, "loss", lambda piece, m: unescaped(F.substring(piece, m["skip"] + 1, m["take"])))
    return texts.withColumns({"turns": F.transform(pieces, turn), "loss_text": F.array_join(under, "")})
