"""Chat formatting: any of several conversation layouts into one marked-up text per conversation.

A table's layout is recognised by a fingerprint: the hash of its nested field paths.  The
fingerprint selects a declarative mapping that says where turns, roles and texts are.  A
table that mixes layouts (JSON lines read with a merged schema) is matched row by row, on the
paths that hold a value in that row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates, as patterns: the opening character, then the rest.
_OPENING, _REST = r"([<\[])", r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class FlatLayout:
    """One column per turn: (role, column) in order; ``optional`` columns may be missing or null."""

    turns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def path_sets(self) -> Iterable[tuple[str, ...]]:
        required = tuple(path for _, path in self.turns if path not in self.optional)
        for n in range(len(self.optional) + 1):
            for some in combinations(self.optional, n):
                yield required + some

    def canonical(self, present: set[str]) -> Column:
        turns = [
            F.when(F.col(path).isNotNull(), F.struct(F.lit(role).alias("role"), F.col(path).cast("string").alias("text")))
            for role, path in self.turns
            if path in present
        ]
        return F.array_compact(F.array(*turns)).cast(TURNS)


@dataclass(frozen=True)
class ListLayout:
    """One array of structs, each with a role field and a text field."""

    column: str
    role: str
    text: str

    def path_sets(self) -> Iterable[tuple[str, ...]]:
        yield (f"{self.column}[].{self.role}", f"{self.column}[].{self.text}")

    def canonical(self, present: set[str]) -> Column:
        return F.transform(
            F.col(self.column),
            lambda m: F.struct(m[self.role].cast("string").alias("role"), m[self.text].cast("string").alias("text")),
        ).cast(TURNS)


#: One row per turn, to be grouped by conversation.
ROW_PATHS = ("conv_id", "role", "text", "turn")
LAYOUTS = (
    ListLayout("messages", "role", "content"),
    ListLayout("conversations", "from", "value"),
    FlatLayout((("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), ("system", "input")),
    FlatLayout((("system", "system"), ("user", "prompt"), ("assistant", "completion")), ("system",)),
    FlatLayout((("system", "system"), ("user", "prompt"), ("assistant", "response")), ("system",)),
    FlatLayout((("system", "system"), ("user", "question"), ("assistant", "answer")), ("system",)),
)
#: Role names of other layouts, by their canonical name.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Every leaf path of a schema; ``[]`` marks an array's elements."""
    found = []
    for field in schema.fields:
        path, kind = prefix + field.name, field.dataType
        while isinstance(kind, T.ArrayType):
            path, kind = path + "[]", kind.elementType
        found += field_paths(kind, path + ".") if isinstance(kind, T.StructType) else [path]
    return found


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def canonical_turns(df: DataFrame) -> DataFrame:
    """Conversations as (conv_id, turns), whatever the layout; ``turns`` is null for an unknown one.

    Field paths that no mapping uses are ignored, so extra columns do no harm.  Rows by turn
    are ordered by turn, then role and text; null turns come first, repeated rows are kept,
    and a row without conv_id is a conversation of its own.  Record layouts take conv_id or
    id as the key, else null.  Null roles and texts become empty.
    """
    paths = set(field_paths(df.schema))
    if fingerprint(paths & set(ROW_PATHS)) == fingerprint(ROW_PATHS):
        alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
        rows = df.select("conv_id", alone.alias("_alone"), F.struct("turn", *_clean(F.col("role"), F.col("text"))).alias("_turn"))
        grouped = rows.groupBy("conv_id", "_alone").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
        return grouped.select("conv_id", F.transform("_turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))

    known = {p for layout in LAYOUTS for some in layout.path_sets() for p in some}
    here = sorted(paths & known)
    holds = [F.when(F.col(path.split("[]")[0]).isNotNull(), F.lit(path)) for path in here]
    found = F.sha2(F.array_join(F.array_compact(F.array(*holds)), "\n"), 256) if here else F.lit("")
    turns = F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        hashes = [fingerprint(some) for some in layout.path_sets() if set(some) <= set(here)]
        if hashes:
            turns = F.when(found.isin(hashes), layout.canonical(set(here))).otherwise(turns)
    key = next((c for c in ("conv_id", "id") if c in df.columns), None)
    clean = F.transform(turns, lambda t: F.struct(*_clean(t["role"], t["text"])))
    return df.select((F.col(key) if key else F.lit(None).cast("long")).alias("conv_id"), clean.alias("turns"))


def _clean(role: Column, text: Column) -> list[Column]:
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    role = F.coalesce(role, F.lit(""))
    return [F.coalesce(names[role], role).alias("role"), F.coalesce(text, F.lit("")).alias("text")]


def escape(text: Column) -> Column:
    """Put one more backslash after the opening character of any control string."""
    return F.regexp_replace(text, _OPENING + r"(\\*)" + _REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _OPENING + r"\\(\\*)" + _REST, "$1$2")


def _role_out(role: Column) -> Column:
    """Roles stand on one line: a percent sign and a line feed are written as in URLs."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(df: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans): the text to train on and the parts that bear the loss.

    ``loss_spans`` has (start, length) in code points of every assistant text.  An empty
    conversation gives an empty text; an unknown layout gives null.
    """
    written = canonical_turns(df).withColumn(
        "_parts",
        F.transform(
            "turns",
            lambda t: F.struct(
                F.concat(F.lit(TURN_START), _role_out(t["role"]), F.lit("\n")).alias("head"),
                escape(t["text"]).alias("body"),
                (t["role"] == "assistant").alias("learn"),
            ),
        ),
    )
    tail = f"{TURN_END}\n"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.char_length(part["head"])
        length = F.char_length(part["body"]).cast("long")
        span = F.struct(begin.alias("start"), length.alias("length"))
        return F.struct(
            (begin + length + len(tail)).alias("at"),
            F.when(part["learn"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return written.select(
        "conv_id",
        F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), "").alias("formatted"),
        F.aggregate("_parts", start, step)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    ended = F.split(formatted, r"<\|im_end\|>\n", -1)
    turns = F.slice(ended, 1, F.greatest(F.size(ended) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        return F.struct(
            _role_in(F.substr(line, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(part, F.char_length(line) + 2)).alias("text"),
        )

    return F.transform(turns, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def format_report(df: DataFrame) -> DataFrame:
    """Digests of every formatted conversation's turns and loss text, both read back from it."""
    read = format_conversations(df).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted"
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
