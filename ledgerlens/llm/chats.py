"""Bring conversations of many layouts into one chat format, with a mask over what a model should learn.

Records are JSON objects. The set of a record's nested field paths is hashed to a fingerprint, and the fingerprint
selects the declarative mapping that turns the record into canonical turns; the search for a fitting mapping runs once
for each fingerprint in a task, not for each record. The template marks every turn::

    <|im_start|>role
    text<|im_end|>

Control strings inside texts, those of other common templates included, get a ``~`` behind their first character (one
more if they have some), so that no text can end its own turn, and reading removes it again.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.batches import slices

START, END = "<|im_start|>", "<|im_end|>\n"
ANGLE, SQUARE = r"~*(?:\|[^<>|]*\||/?s)>", r"~*/?INST\]"
CONTROL = rf"<(?={ANGLE})|\[(?={SQUARE})"
ESCAPED = re.compile(rf"(?<=<)~(?={ANGLE})|(?<=\[)~(?={SQUARE})")


@dataclass(frozen=True)
class Mapping:
    """How one layout holds its turns; paths name nested fields with dots, and ``[]`` goes through a list.

    Either ``role`` and ``text`` are read from every item of ``each`` (the record itself if empty), or ``fixed`` lists
    each turn's role with the fields that make up its text, of which ``optional`` ones may be missing. ``order`` gives
    the place of records that hold one turn each.
    """

    each: str = ""
    role: str = ""
    text: str = ""
    order: str = ""
    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: frozenset[str] = field(default_factory=frozenset)

    def needs(self) -> set[str]:
        inside = f"{self.each}." if self.each else ""
        own = {inside + self.role, inside + self.text} if self.role else set()
        return own | ({self.order} if self.order else set()) | {p for _, paths in self.fixed for p in paths} - self.optional


# The first mapping whose fields a record has is used.
MAPPINGS = (
    Mapping(each="messages[]", role="role", text="content[].text"),
    Mapping(each="messages[]", role="role", text="content"),
    Mapping(each="conversations[]", role="from", text="value"),
    Mapping(role="message.author.role", text="message.content.parts[]", order="index"),
    Mapping(role="from", text="value", order="step"),
    Mapping(role="role", text="text", order="turn"),
    Mapping(fixed=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=frozenset({"system", "input"})),
    Mapping(fixed=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=frozenset({"system"})),
    Mapping(fixed=(("user", ("prompt",)), ("assistant", ("completion",)))),
)
# Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value, path: str = "") -> Iterator[str]:
    """Paths of all fields below ``value``; every item of a list has the path of the list and ``[]``."""
    if isinstance(value, dict):
        for name, inner in value.items():
            own = f"{path}.{name}" if path else name
            yield own
            yield from field_paths(inner, own)
    elif isinstance(value, list):
        yield path + "[]"
        for inner in value:
            yield from field_paths(inner, path + "[]")


def fingerprint(paths: frozenset[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode("utf-8", "replace"), digest_size=8).hexdigest()


def values_at(value, path: str) -> list:
    """All values that ``path`` leads to; missing fields have none."""
    found = [value]
    for step in path.split(".") if path else []:
        name = step.removesuffix("[]")
        found = [v[name] for v in found if isinstance(v, dict) and name in v]
        if step != name:
            found = [inner for v in found if isinstance(v, list) for inner in v]
    return found


def joined(values: list, between: str = "\n") -> str:
    return between.join(v if isinstance(v, str) else json.dumps(v, ensure_ascii=False) for v in values if v is not None)


def turns_of(record, mapping: Mapping) -> Iterator[tuple[int, int, str, str]]:
    """``turn, part, role, text`` of a record."""
    order = next((v for v in values_at(record, mapping.order) if isinstance(v, int)), 0) if mapping.order else 0
    for part, (role, paths) in enumerate(mapping.fixed):
        filled = [v for p in paths for v in values_at(record, p) if v not in (None, "")]
        if filled or role != "system":
            yield order, part, role, joined(filled, "\n\n")
    if mapping.role:
        for part, item in enumerate(values_at(record, mapping.each)):
            role = joined(values_at(item, mapping.role)).replace("\n", " ")
            yield order, part, ROLES.get(role, role), joined(values_at(item, mapping.text))


def read_records(batches: Iterator[pa.RecordBatch], mappings: tuple[Mapping, ...]) -> Iterator[pa.RecordBatch]:
    """The turns of every record, in batches of a few megabytes of JSON."""
    chosen: dict[frozenset[str], tuple[str, Mapping | None]] = {}
    for batch in batches:
        for part in slices(batch, "record"):
            rows = []
            for name, text in zip(part.column("conv_id").to_pylist(), part.column("record").to_pylist()):
                try:
                    record = json.loads(text or "null", strict=False)
                except ValueError:
                    record = None
                paths = frozenset(field_paths(record))
                if paths not in chosen:
                    chosen[paths] = fingerprint(paths), next((m for m in mappings if m.needs() <= paths), None)
                layout, mapping = chosen[paths]
                if mapping is None:
                    rows.append((name, layout, None, None, None, None))
                else:
                    rows.extend((name, layout, *turn) for turn in turns_of(record, mapping))
            columns = list(zip(*rows)) or [()] * 6
            types = [part.schema.field("conv_id").type, pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "layout", "turn", "part", "role", "text"])


def canonical_turns(records: DataFrame, mappings: tuple[Mapping, ...] = MAPPINGS) -> DataFrame:
    """``conv_id, layout, turn, part, role, text`` of records given as ``conv_id`` and ``record`` (JSON).

    A conversation may be one record or many. ``layout`` is the fingerprint. A record that no mapping fits, or that isn't
    a JSON object, has one row with only ``conv_id`` and ``layout``, so that missing mappings can be found by counting.
    Null texts are empty. A list without items has no turns. Other columns are ignored.
    """
    fields = StructType(records.select("conv_id").schema.fields + StructType.fromDDL("layout string, turn long, part int, role string, text string").fields)
    return records.select("conv_id", "record").mapInArrow(lambda batches: read_records(batches, mappings), fields)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, "$0~")


def format_chats(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss``: one text for every conversation of ``canonical_turns``.

    ``loss`` lists where the texts of the role ``learned`` start and end in ``formatted``, in code points. Turns go by
    ``turn`` and ``part``, then by role and text where both repeat; repeated rows stay. Records without a mapping are
    left out. A conversation becomes one value, so a task holds it whole.
    """
    known = turns.where("role is not null").select("conv_id", "turn", "part", "role", F.coalesce("text", F.lit("")).alias("text"))
    marked = known.withColumn("head", F.concat(F.lit(START), escaped(F.col("role")), F.lit("\n"))).withColumn("body", escaped(F.col("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "part", "role", "text")
    whole = F.concat("head", "body", F.lit(END))
    placed = marked.withColumn("place", F.row_number().over(order)).withColumn("end", F.sum(F.length(whole)).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END))
    span = F.when(F.col("role") == learned, F.struct((F.col("end") - F.length("body")).alias("start"), "end"))
    rows = F.array_sort(F.collect_list(F.struct("place", whole.alias("whole"), span.alias("span"))))
    return placed.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id", F.array_join("rows.whole", "").alias("formatted"), F.filter("rows.span", lambda s: s.isNotNull()).alias("loss"))


def unescaped(text: str) -> str:
    return ESCAPED.sub("", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = (turn.removeprefix(START).partition("\n") for turn in formatted.split(END)[:-1])
    return [(unescaped(role), unescaped(text)) for role, _, text in turns]


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "formatted"):
            rows = []
            for text, loss in zip(part.column("formatted").to_pylist(), part.column("loss").to_pylist()):
                turns = read_turns(text)
                learned = "".join(unescaped(text[s["start"] : s["end"]]) for s in loss)
                every = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(every.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([part.column("conv_id"), *[pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)]], ["conv_id", *names])


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as counts and SHA-256 digests, to compare with the source.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break, ``loss_sha256`` the learned texts
    one after another; lengths are in code points.
    """
    fields = StructType(chats.select("conv_id").schema.fields + StructType.fromDDL("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").fields)
    return chats.select("conv_id", "formatted", "loss").mapInArrow(digests, fields)
