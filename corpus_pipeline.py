"""Turns a table of documents into sequences for training a language model.

The stages drop documents in no known language and of poor quality, keep one of each group of near
duplicates, cut out passages that earlier documents have, and pack what is left. Every stage is
written as a table, and the next one reads it, so a lost executor or a stopped run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnwise.llm import languages, neardups, packing, quality, repeats
from earnwise.session import cut_lineage

STAGES = [
    ("language", languages.keep_identified),
    ("quality", quality.keep_good),
    ("near duplicates", neardups.keep_one_of_each),
    ("repeated passages", repeats.cut_repeats),
    ("packing", packing.pack_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder`` that pass every stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
