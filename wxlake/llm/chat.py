"""Chat formatting: heterogeneous records become canonical turns, then marked-up text.

Training sets lay out conversations in many ways. ``LAYOUTS`` declares, per way,
the nested fields that carry the conversation and how they read as turns. A
layout's fingerprint is a hash over the paths of its fields. Of the layouts whose
fingerprint equals that of the same fields as far as the record fills them, the one
with most fields converts it. All steps are Spark expressions.

In the text, each turn is a block ``<|turn|>role<|text|>text<|end|>``. Where a
role or text itself has ``<|``, with any backslashes in between, one more
backslash goes in, so markers are unambiguous and every text reads back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F, types as T

from wxlake.sources.tables import read_table

OPEN, TEXT, CLOSE = "<|turn|>", "<|text|>", "<|end|>"

TURNS = "array<struct<role:string,text:string>>"


def _listed(column: str, role: str, text: str) -> str:
    return f"transform({column}, m -> named_struct('role', m.{role}, 'text', m.{text}))"


def _exchange(user: str, assistant: str, system: str = "NULL") -> str:
    """One question and answer, after a system turn where there is one."""
    return (
        f"filter(array(named_struct('role', 'system', 'text', {system}), named_struct('role', 'user', 'text', {user}), "
        f"named_struct('role', 'assistant', 'text', {assistant})), t -> t.role != 'system' OR t.text IS NOT NULL)"
    )


#: Paths that carry a conversation, and the SQL expression that reads them as turns.
LAYOUTS = {
    ("messages.content", "messages.role"): _listed("messages", "role", "content"),
    ("messages.role", "messages.text"): _listed("messages", "role", "text"),
    ("conversations.from", "conversations.value"): (
        "transform(conversations, m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))"
    ),
    ("prompt", "response"): _exchange("prompt", "response"),
    ("completion", "prompt"): _exchange("prompt", "completion"),
    ("instruction", "output"): _exchange("instruction", "output"),
    ("input", "instruction", "output"): _exchange("concat(instruction, '\\n\\n', input)", "output"),
    ("prompt", "response", "system"): _exchange("prompt", "response", "system"),
}
KNOWN = sorted({path for paths in LAYOUTS for path in paths})
#: Fields that many records have and leave empty.
OPTIONAL = {"input", "system"}


def field_paths(schema: T.StructType) -> set[str]:
    """Dotted paths of all string fields, through structs and lists of structs."""
    found = set()
    for f in schema:
        kind = f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else f.dataType
        if isinstance(kind, T.StructType):
            found |= {f"{f.name}.{p}" for p in field_paths(kind)}
        elif isinstance(f.dataType, T.StringType):
            found.add(f.name)
    return found


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` as struct ``record`` with ``fingerprint`` and ``turns`` (role, text).

    A known field counts as filled if its column is not null; a list must have
    entries, and an optional text characters. A record may fill fields of several
    layouts: the one with most fields wins, then the first in ``LAYOUTS``. Records
    that fill the fields of no layout, such as empty ones, get null turns and a null
    fingerprint. Null roles and texts read as empty. Fields that no layout names are
    ignored, whatever they are called. Equal rows are converted alike; an empty table
    gives no rows.
    """
    there = field_paths(records.schema)

    def filled(path: str) -> Column:
        column = F.col(f"`{path.split('.')[0]}`")
        enough = F.size(column) > 0 if "." in path else column != "" if path in OPTIONAL else column.isNotNull()
        return F.when(enough, F.lit(path))

    fingerprint, turns = F.lit(None).cast("long"), F.lit(None).cast(TURNS)
    for paths, reading in sorted(reversed(LAYOUTS.items()), key=lambda layout: len(layout[0])):
        if there.issuperset(paths):
            own = _fingerprint(F.array(*map(F.lit, sorted(paths))))
            fits = _fingerprint(F.array_compact(F.array(*map(filled, sorted(paths))))) == own
            fingerprint = F.when(fits, own).otherwise(fingerprint)
            turns = F.when(fits, F.expr(reading).cast(TURNS)).otherwise(turns)
    text = lambda c: F.coalesce(c, F.lit(""))
    return records.select(
        F.struct("*").alias("record"), fingerprint.alias("fingerprint"),
        F.transform(turns, lambda t: F.struct(text(t["role"]).alias("role"), text(t["text"]).alias("text"))).alias("turns"),
    )


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def formatted(chats: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``chats`` with ``formatted``, the marked-up text of its ``turns``, and ``loss_mask``.

    The mask has an entry for each turn: after how many characters of the turn's
    block the text to train on begins, and its length, 0 for other roles.
    """
    block = lambda t: F.concat(F.lit(OPEN), _escaped(t["role"]), F.lit(TEXT), _escaped(t["text"]), F.lit(CLOSE))
    span = lambda t: F.struct(
        (F.length(_escaped(t["role"])) + len(OPEN + TEXT)).alias("skip"),
        F.when(t["role"] == trained_role, F.length(_escaped(t["text"]))).otherwise(0).alias("take"),
    )
    return chats.withColumns({
        "formatted": F.array_join(F.transform("turns", block), ""), "loss_mask": F.transform("turns", span),
    })


def read_back(texts: DataFrame) -> DataFrame:
    """``texts`` with the ``turns`` that its column ``formatted`` holds, and ``trained``, the texts under ``loss_mask``."""
    blocks = F.split("formatted", re.escape(CLOSE))
    parts = lambda b: F.split(F.substr(b, F.lit(len(OPEN) + 1)), re.escape(TEXT))
    under = lambda b, m: F.when(m["take"] > 0, _unescaped(F.substr(b, m["skip"] + 1, m["take"])))
    return (
        texts.withColumn("blocks", F.slice(blocks, 1, F.size(blocks) - 1))
        .withColumn("turns", F.transform("blocks", lambda b: F.struct(
            _unescaped(parts(b)[0]).alias("role"), _unescaped(parts(b)[1]).alias("text"))))
        .withColumn("trained", F.array_compact(F.zip_with("blocks", "loss_mask", under)))
        .drop("blocks")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations kept as one row per turn, read them back and digest what was read.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are put in
    order; rows that share a turn follow by role and text, and repeated rows count
    each. Rows with a null conversation form one conversation.
    """
    records = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    chats = formatted(canonical_turns(records)).select("record.conv_id", "formatted", "loss_mask")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("trained", "")
    return read_back(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
