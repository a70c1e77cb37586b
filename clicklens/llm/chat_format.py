"""Chat records of different layouts as one formatted text with a loss mask.

The fields that a record fills are hashed to a fingerprint, which selects a
declarative mapping from that layout to canonical turns ``(role, text)``.
Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


@dataclass(frozen=True)
class Layout:
    """Either ``each``: an array column whose elements hold ``role`` and
    ``text`` fields; or ``turns``: a role and the text columns joined by a
    blank line, for each turn."""

    each: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def paths(self) -> frozenset[str]:
        if self.each:
            return frozenset({f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"})
        return frozenset(c for _, columns in self.turns for c in columns)


LAYOUTS = (
    Layout(each="messages", role="role", text="content"),
    Layout(each="messages", role="role", text="text"),
    Layout(each="conversations", role="from", text="value"),
    Layout(turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)


@dataclass(frozen=True)
class Template:
    """Marks around each turn. ``control`` strings never appear in the output
    except as marks: inside texts a backslash parts their first character from
    the rest, and a backslash itself is doubled, which ``unescape`` undoes."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

    def escape(self, value: Column) -> Column:
        inside = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})"
                          for c in (self.turn, self.text, self.end, *self.control))
        return F.regexp_replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), inside, r"\\")

    @staticmethod
    def unescape(value: Column) -> Column:
        return F.regexp_replace(value, r"(?s)\\(.)", "$1")


def _filled_paths(records: DataFrame, known: set[str]) -> Column:
    """Sorted paths of the known fields that a record fills. An array fills
    the fields of its elements, whether or not single values are null."""
    found = {}
    for field in records.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType):
            for name in field.dataType.elementType.names:
                found[f"{field.name}[].{name}"] = column
        else:
            found[field.name] = column
    present = [F.when(found[p].isNotNull(), F.lit(p)) for p in sorted(known & set(found))]
    return F.concat_ws(",", *present) if present else F.lit("")


def _turns_of(layout: Layout, records: DataFrame) -> Column | None:
    """The layout's turns, or None where the table lacks its columns."""
    empty = F.lit("")
    if layout.each:
        kind = dict(records.dtypes).get(layout.each)
        if kind is None or not {layout.role, layout.text} <= set(records.schema[layout.each].dataType.elementType.names):
            return None
        return F.transform(F.col(layout.each), lambda m: F.struct(
            F.coalesce(m[layout.role].cast("string"), empty).alias("role"),
            F.coalesce(m[layout.text].cast("string"), empty).alias("text")))
    known = set(records.columns)
    turns = []
    for role, columns in layout.turns:
        parts = [F.col(f"`{c}`").cast("string") for c in columns if c in known]
        if parts:
            turns.append(F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *parts).alias("text")))
    return F.array(*turns) if turns else None


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout_fingerprint`` and ``turns``, an array of
    ``(role, text)`` in order.

    Null roles and texts become empty ones. A record in which some fields of a
    layout are null still counts as that layout (the first that has all filled
    fields). A record that fills fields of no single layout, or none at all,
    has null ``turns``. Other columns pass through; columns already named
    ``turns`` or ``layout_fingerprint`` are replaced.
    """
    chosen: dict[str, Layout] = {}
    for layout in layouts:
        paths = sorted(layout.paths)
        for size in range(len(paths), 0, -1):
            for part in combinations(paths, size):
                chosen.setdefault(",".join(part), layout)
        chosen[",".join(paths)] = next(x for x in layouts if x.paths == layout.paths)
    fingerprint = F.xxhash64(_filled_paths(records, {p for x in layouts for p in x.paths}))
    by_layout: dict[Layout, list[str]] = {}
    for paths, layout in chosen.items():
        by_layout.setdefault(layout, []).append(paths)
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout, keys in by_layout.items():
        mapped = _turns_of(layout, records)
        if mapped is not None:
            turns = F.when(F.col("layout_fingerprint").isin(*[F.xxhash64(F.lit(k)) for k in keys]),
                           mapped).otherwise(turns)
    return (records.drop("layout_fingerprint").withColumn("layout_fingerprint", fingerprint)
            .withColumn("turns", turns))


def format_chats(records: DataFrame, template: Template = Template(), learn_from: str = "assistant",
                 layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``formatted`` and ``loss_spans`` to ``canonical_turns(records)``.

    ``loss_spans`` are the byte ranges ``(start, length)`` of the formatted
    text's UTF-8 form that hold texts of the role ``learn_from``, marks and
    role names left out. No turns give an empty text; null turns give null.
    """
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(template.turn), template.escape(t.role), F.lit(template.text)).alias("head"),
        template.escape(t.text).alias("body"), (t.role == learn_from).alias("learn")))
    start = F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    spans = F.aggregate("_pieces", F.struct(*start), lambda done, p: F.struct(
        (done.at + F.octet_length(p.head) + F.octet_length(p.body) + len(template.end.encode())).alias("at"),
        F.when(p.learn, F.concat(done.spans, F.array(F.struct(
            (done.at + F.octet_length(p.head)).alias("start"), F.octet_length(p.body).alias("length")))))
        .otherwise(done.spans).alias("spans")), lambda done: done.spans)
    return (canonical_turns(records, layouts).withColumn("_pieces", pieces)
            .withColumn("formatted", F.when(F.col("turns").isNotNull(), F.array_join(
                F.transform("_pieces", lambda p: F.concat(p.head, p.body, F.lit(template.end))), "")))
            .withColumn("loss_spans", spans).drop("_pieces"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text, exactly as they were before escaping."""
    quoted = [f"\\Q{mark}\\E" for mark in (template.turn, template.text)]
    parts = F.split(formatted, quoted[0])
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.struct(
        template.unescape(F.split(p, quoted[1])[0]).alias("role"),
        template.unescape(F.substring_index(F.split(p, quoted[1])[1], template.end, 1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column, template: Template = Template()) -> Column:
    """The texts under the loss mask, unescaped and joined."""
    raw = formatted.cast("binary")
    return F.array_join(F.transform(spans, lambda s: template.unescape(
        F.substr(raw, s.start + 1, s.length).cast("string"))), "")


def messages_by_turn(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One record per conversation from a table with a row per turn: ``key``
    and ``messages``, ordered by turn (ties by role, then text)."""
    return rows.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))


def formatted_chats(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Formats all records and reads turns and loss text back from the output
    as digests, so that a later change to the template can be compared."""
    done = format_chats(records)
    turns = read_turns(F.col("formatted"))
    loss = read_loss_text(F.col("formatted"), F.col("loss_spans"))
    return (done.select(key, "formatted", turns.alias("read"), loss.alias("loss"))
            .select(key, F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("read", lambda t: F.concat(
                        t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
