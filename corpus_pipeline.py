"""From raw documents to training sequences, in stages that are written and read again.

Each stage takes the documents that the one before it kept, decides over all of them and
returns those that go on, with the columns they came with; the last returns the pieces of
the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carryover.llm import benchmark_overlap, disclosure, near_duplicates, sequence_packing, weak_quality
from carryover.llm.queries import TOKENIZER, table
from carryover.session import materialize


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the quality classifier takes for junk."""
    return weak_quality.good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold passages of benchmark items."""
    return benchmark_overlap.without_contaminated(docs, table(spark, folder, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and terms that give it away, in the text."""
    return disclosure.sanitised(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return sequence_packing.pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality classifier", good_text),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", no_benchmark_text),
    ("personal data", no_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each result is written before it is used."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
