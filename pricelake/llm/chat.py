"""Chat records of several layouts as one marked-up text with a loss mask.

Records are JSON of any size.  Their schema fingerprint, a hash of the nested
field paths that is taken from the record without its texts, picks the mapping that turns a layout into ``(role, text)`` turns.  A turn is
written as ``### role: text</turn>`` and a line break; backslashes break up
whatever in a role or text could be read as markup, so that every text comes
back as it was.  The loss mask holds the spans of what the assistant says.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
LEARNT_ROLE = "assistant"
# No record up to this size is too large for Spark's JSON functions.
SURE_BYTES = 1 << 24
_body = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# A field name with its text value or before another value, or a text in a list.
_strings = rf'(?s)("{_body}"\s*+:\s*+)(?:("){_body}(")|(?!"))|("){_body}(")'
_repeats = r"(\{[^{}\[\]]*+\})(?:\s*+,\s*+\1)++"


@dataclass(frozen=True)
class Layout:
    """How to read turns from records of one shape.

    ``example`` is a record of that shape.  Either ``turns`` is the path of a
    list with a ``role`` and a ``text`` field, or ``fields`` names the role of
    each path that holds one turn.
    """

    name: str
    example: str
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, str], ...] = ()

    def read(self, record: Column) -> Column:
        """The turns of a JSON record; a null text is an empty one.

        Null if the record is not JSON after all.  A record that may only be
        too large to read is an error.
        """
        kind = f"array<struct<`{self.role}`:string,`{self.text}`:string>>"
        paths = {self.turns: kind} if self.turns else {path: "string" for _, path in self.fields}
        schema = ", ".join(f"`{path.removeprefix('$.')}` {t}" for path, t in paths.items())
        parsed = F.from_json(record, f"{schema}, _broken string", {
            "columnNameOfCorruptRecord": "_broken", "maxStringLen": str((1 << 31) - 1)})

        def turns(row: Column) -> Column:
            if self.turns:
                found = F.transform(row[self.turns.removeprefix("$.")],
                                    lambda t: _turn(t[self.role], t[self.text]))
            else:
                found = F.array(*(_turn(F.lit(role), row[path.removeprefix("$.")])
                                  for role, path in self.fields))
            return F.when(row["_broken"].isNull(), found)

        found = F.transform(F.array(parsed), turns)
        return F.transform(found, lambda t: F.when(
            t.isNull() & (F.octet_length(record) > SURE_BYTES), _too_large(record)).otherwise(t))[0]


LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', turns="$.messages"),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}',
           turns="$.conversations", role="from", text="value"),
    Layout("prompt", '{"prompt": "", "response": ""}',
           fields=(("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("instruction", '{"instruction": "", "output": ""}',
           fields=(("user", "$.instruction"), ("assistant", "$.output"))),
    Layout("instruction with input", '{"instruction": "", "input": "", "output": ""}',
           fields=(("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))


def _too_large(record: Column) -> Column:
    return F.raise_error(F.concat(F.lit("Chat record cannot be read; its size in bytes is "),
                                  F.octet_length(record).cast("string")))


def fingerprint(record: Column) -> Column:
    """Hash of the field paths of a JSON record, whatever its values are.

    Texts are emptied and equal neighbours in lists left out before parsing,
    so the size of a conversation does not matter.
    """
    bare = F.regexp_replace(F.regexp_replace(record, _strings, "$1$2$3$4$5"), _repeats, "$1")
    parsed = F.try_parse_json(bare)
    shape = F.schema_of_variant(F.when(parsed.isNull() & (F.octet_length(bare) > SURE_BYTES),
                                       _too_large(record)).otherwise(parsed))
    return F.xxhash64(F.regexp_replace(shape, r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]+\))?", ""))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` to rows with a JSON ``record``.

    Both are null where the record is null, not JSON, or of a shape that no
    layout has.  An empty list of turns has the shape of no layout either.
    """
    examples = records.sparkSession.createDataFrame([(x.name, x.example) for x in layouts],
                                                    "name string, example string")
    shapes = {r["name"]: r["shape"] for r in examples.select(
        "name", fingerprint(F.col("example")).alias("shape")).collect()}
    record = F.col("record")
    layout, turns = F.lit(None).cast("string"), F.lit(None)
    for x in layouts:
        own = F.col("_shape") == shapes[x.name]
        layout = F.when(own, x.name).otherwise(layout)
        turns = F.when(own, x.read(record)).otherwise(turns)
    return (records.withColumn("_shape", fingerprint(record))
            .withColumn("layout", layout).withColumn("turns", turns).drop("_shape"))


def escaped(text: Column) -> Column:
    """Backslashes and turn marks after a backslash, turn ends with one inside."""
    return F.replace(F.regexp_replace(text, r"(\\|###)", r"\\$1"), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted(conversations: DataFrame) -> DataFrame:
    """Add ``formatted`` and the ``loss_spans`` to rows with ``turns``.

    A span is the start and length, in characters of ``formatted``, of one
    assistant text as written there.  Null turns are formatted as none.
    """
    role = F.transform("turns", lambda t: F.concat(
        F.lit("### "), F.replace(escaped(t["role"]), F.lit(":"), F.lit("\\:")), F.lit(": ")))
    text = F.transform("turns", lambda t: escaped(t["text"]))
    pieces = F.coalesce(F.zip_with(F.arrays_zip(role.alias("head"), text.alias("body")), "turns",
                                   lambda p, t: F.struct(p["head"].alias("head"), p["body"].alias("body"),
                                                         (t["role"] == LEARNT_ROLE).alias("learnt"))),
                        F.array().cast("array<struct<head:string,body:string,learnt:boolean>>"))
    end = F.lit(TURN_END)
    spans = F.aggregate(
        "_pieces", F.struct(F.lit(0).alias("at"),
                            F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.char_length(p["head"]) + F.char_length(p["body"]) + len(TURN_END)).alias("at"),
            F.when(p["learnt"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.char_length(p["head"])).alias("start"),
                F.char_length(p["body"]).alias("length"))))).otherwise(done["spans"]).alias("spans")))
    return (conversations.withColumn("_pieces", pieces)
            .withColumn("formatted", F.concat_ws("", F.transform(
                "_pieces", lambda p: F.concat(p["head"], p["body"], end))))
            .withColumn("loss_spans", spans["spans"]).drop("_pieces"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as they were before."""
    written = F.filter(F.split(text, TURN_END), lambda t: t != "")
    pattern = r"(?s)^### ((?:[^:\\]|\\.)*): (.*)$"
    return F.transform(written, lambda t: F.struct(
        unescaped(F.regexp_extract(t, pattern, 1)).alias("role"),
        unescaped(F.regexp_extract(t, pattern, 2)).alias("text")))


def loss_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask, as the assistant said it."""
    return F.concat_ws("", F.transform(spans, lambda s: unescaped(
        F.substring(text, s["start"] + 1, s["length"]))))


def message_records(rows: DataFrame) -> DataFrame:
    """One record in the ``messages`` layout per ``conv_id`` from a row per turn.

    Turns are ordered by ``turn`` (null first), then role and text; repeated
    rows are repeated turns.
    """
    turn = F.struct("turn", "role", "text")
    messages = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_json(
        F.struct(messages.alias("messages")), {"ignoreNullFields": "false"}).alias("record"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format each record and sum up what can be read back from the result."""
    said = formatted(canonical_turns(records)).select("conv_id", "formatted", "loss_spans")
    back = said.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    every = F.concat_ws("", F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
