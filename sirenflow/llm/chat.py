"""Chat records of mixed layouts as one training format.

Each record is a variant value. Declarative layouts say where roles and texts lie.
A record's schema fingerprint, the hash of those of its nested field paths that any
layout knows, selects the layout that gives its canonical turns. Other fields don't
enter the fingerprint, so they do no harm. The template marks turns and escapes control strings inside them, so every text can
be read back exactly.

A null text is empty and a null role has an empty name. Turns with a null
number come first; turns with equal numbers are ordered by role and text, and
repeated ones all stay. A record of an unknown layout has null turns, and is
returned as it came. An empty
table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """A record layout: either one field per turn or a list of messages.

    ``fields`` lists (role, field) in turn order. ``messages`` names the list ("" for a
    record that is itself one message) and its role and text fields.
    """

    fields: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None


# A layout stands before those that need only some of its fields.
LAYOUTS = (
    Layout(messages=("messages", "role", "content")),
    Layout(messages=("conversations", "from", "value")),
    Layout(messages=("", "role", "text")),
    Layout(messages=("", "role", "content")),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
)
# Names that some layouts give to the canonical roles.
ROLES = {"human": "user", "gpt": "assistant"}


def _has(record: Column, field: str) -> Column:
    return F.try_variant_get(record, f"$.{field}", "variant").isNotNull()


def needed_paths(layout: Layout) -> tuple[str, ...]:
    """The nested field paths of a layout, such as ``prompt`` or ``messages[].role``."""
    if layout.fields:
        return tuple(field for _, field in layout.fields)
    place, *fields = layout.messages
    return tuple(f"{place}[].{field}" if place else field for field in fields)


def known_paths(layouts: tuple[Layout, ...]) -> list[str]:
    return sorted({path for layout in layouts for path in needed_paths(layout)})


def schema_fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """A hash of the known paths that the record has.

    An empty list has all paths below it. A list with an item that has none of them has no path.
    """
    paths = known_paths(layouts)

    def present(path: str) -> Column:
        place, nested, field = path.partition("[].")
        if not nested:
            return _has(record, path)
        listed = F.try_variant_get(record, f"$.{place}", "array<variant>")
        beside = [p.removeprefix(f"{place}[].") for p in paths if p.startswith(f"{place}[].")]
        return (F.size(listed) == 0) | (F.exists(listed, lambda m: _has(m, field))
                                        & F.forall(listed, lambda m: reduce(or_, [_has(m, f) for f in beside])))

    return F.xxhash64(F.array_compact(F.array(*[F.when(present(path), path) for path in paths])))


def layouts_by_fingerprint(spark: SparkSession, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Columns fingerprint and layout: for each set of known paths, the first layout that needs no others.

    The table has at most two to the power of the number of known paths rows.
    """
    paths = known_paths(layouts)
    held = F.array_compact(F.array(*[F.when(F.col("id").bitwiseAND(1 << i) != 0, path) for i, path in enumerate(paths)]))
    masks = [sum(1 << paths.index(path) for path in needed_paths(layout)) for layout in layouts]
    first = F.coalesce(*[F.when(F.col("id").bitwiseAND(mask) == mask, n) for n, mask in enumerate(masks)])
    return spark.range(1 << len(paths)).select(F.xxhash64(held).alias("fingerprint"), first.alias("layout")).filter("layout is not null")


def _turns(record: Column, layout: Layout) -> Column:
    def text(path: str) -> Column:
        return F.coalesce(F.try_variant_get(record, path, "string"), F.lit(""))

    if layout.fields:
        return F.array(*[F.struct(F.lit(role).alias("role"), text(f"$.{field}").alias("text"))
                         for role, field in layout.fields])
    place, role, body = layout.messages
    if not place:
        return F.array(F.struct(text(f"$.{role}").alias("role"), text(f"$.{body}").alias("text")))
    listed = F.try_variant_get(record, f"$.{place}", f"array<struct<`{role}`: string, `{body}`: string>>")
    return F.transform(listed, lambda m: F.struct(F.coalesce(m[role], F.lit("")).alias("role"),
                                                  F.coalesce(m[body], F.lit("")).alias("text")))


def canonical_turns(record: Column, layout: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The record's turns as (role, text), read by the layout of that number; null if it is null."""
    chosen = F.coalesce(*[F.when(layout == n, _turns(record, own)) for n, own in enumerate(layouts)])
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(chosen, lambda t: F.struct(
        F.coalesce(F.try_element_at(names, t["role"]), t["role"]).alias("role"), t["text"].alias("text")))


def escape(text: Column) -> Column:
    r"""Put a backslash into each ``<|``, and one more where backslashes stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def render(turns: Column) -> Column:
    """Formatted pieces (text, loss) of a conversation; joined, they are the training text.

    ``loss`` marks the pieces that a model is trained to write: assistant texts alone.
    """
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    marked = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != "")
    return F.transform(marked, lambda x: F.struct(
        _unescape_role(F.substring_index(x, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(x, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def format_conversations(rows: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One formatted conversation per ``conv_id`` from rows (conv_id, turn, record).

    A record may hold one turn or several. Gives ``pieces``, the joined ``formatted``, and in
    ``unknown`` the records (turn, record as JSON) that fit no layout and so are missing in the text.
    """
    marked = rows.select("conv_id", "turn", "record", schema_fingerprint(F.col("record"), layouts).alias("fingerprint"))
    known = F.broadcast(layouts_by_fingerprint(rows.sparkSession, layouts))
    read = marked.join(known, "fingerprint", "left").select(
        "conv_id", "turn", "record", canonical_turns(F.col("record"), F.col("layout"), layouts).alias("read"))
    turns = read.select(
        "conv_id", "turn", F.when(F.col("read").isNull(), F.named_struct(
            F.lit("turn"), F.col("turn"), F.lit("record"), F.to_json("record"))).alias("unknown"),
        F.posexplode_outer("read").alias("part", "said"))
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("part").isNotNull(), F.struct(
            "turn", "part", F.col("said.role").alias("role"), F.col("said.text").alias("text"))))).alias("turns"),
        F.sort_array(F.collect_list("unknown")).alias("unknown"))
    return (whole.select("conv_id", render(F.col("turns")).alias("pieces"), "unknown")
            .withColumn("formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), "")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format turn rows (conv_id, turn, role, text) and report what a reader of the output gets back."""
    records = rows.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    out = format_conversations(records).select(
        "conv_id", "formatted", read_back(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
        .alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
