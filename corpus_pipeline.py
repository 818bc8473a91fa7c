"""From raw documents to packed training windows, stage by stage.

Each stage reads what the one before has written: ``STAGES`` names them in order, and
``run`` applies them to the table ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, functions as F

from wxlake.llm import block_naming, language, mixing, near_duplicates, packing
from wxlake.llm.common import documents, staged, without


def in_known_language(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are near enough to a language of the labelled ones."""
    found = language.identified(docs, language.train(docs))
    return found.where("NOT rejected").select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows as struct ``doc`` with a number of their own, as ``doc_id`` may repeat or be missing."""
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")


def without_copies(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each text: the one with the largest number, also where numbers repeat or are missing."""
    rows = _numbered(docs)
    keyed = rows.select(F.struct("doc.doc_id", "row").alias("place"), "doc.text")
    dropped = block_naming.name_documents(keyed, key="place").where("NOT kept").select("place.row")
    dropped = staged(dropped, "copies")
    return without(rows, dropped, "row").select("doc.*")


def without_near_copies(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, also where numbers repeat or are missing. Texts without words stay."""
    rows = _numbered(docs)
    found = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    dropped = found.where("component_id != doc_id").select(F.col("doc_id").alias("row"))
    dropped = staged(dropped, "near-copies")
    return without(rows, dropped, "row").select("doc.*")


def mixed_by_source(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixing.mixed(docs)


def packed(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training windows."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("known language", in_known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mix of sources", mixed_by_source),
    ("packed windows", packed),
]


def run(spark, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
