"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; its
rows are written as Parquet and read again as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wifiq.llm import mixing, packing, quality, repeats, simhash
from wifiq.llm.tables import read_table
from wifiq.sources.workdir import materialize


#: Bytes of a repeated string that is cut out: no passage of over 50 words is shorter.
PASSAGE_BYTES = 250


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier, fitted on the labels table, rejects."""
    return quality.keep_good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of PASSAGE_BYTES or more that occur more than once out of all texts."""
    return repeats.texts_without_repeats(docs, PASSAGE_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents so that every stretch of them follows the sources' target weights."""
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts' tokens into sequences, in the order of the mix."""
    return packing.pack_documents(mixing.as_written(docs), packing.default_tokenizer())


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
