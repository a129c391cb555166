"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. All but the last return documents
with the columns they came with; the last returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, language_id, packing, quality_classifier, simhash
from vigil.llm.common import stored
from vigil.llm.jobs import WORD_VOCABULARY_END, site_of, tokenizer_file
from vigil.session import job
from vigil.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; null texts and texts without letters go."""
    return language_id.keep_identified(docs, language_id.train(docs.select("text", "lang")))


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that text and site together make likely to be good and not toxic."""
    labels = quality_classifier.usable(read_table(spark, sf_dir, "labels"))
    return quality_classifier.score_documents(docs, labels, *site_of(docs), keep=docs.columns).where("accepted").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return simhash.keep_one_per_group(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those made up of them to a twentieth or more go."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), WORD_VOCABULARY_END)


STAGES = [
    ("language ID", identify_language),
    ("quality classifier", classify_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("packing", pack_sequences),
]


@job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. Each stage's result is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
