"""Corpus preparation from raw documents to tokens, as stages that are each written and read again.

Every stage takes (spark, docs, sf_dir), where docs is what the stage before
it kept, and returns the documents to go on with; the last returns tokens.
Files are not read back in the order in which they were written, so the mix is
kept as a column: training takes the tokens by ascending slot.

Stages accept nulls in any column, repeated rows, empty tables and further
columns of any name; the first four return all columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm import lexicon, line_quality, mixing, repeats, simhash
from ticketlens.llm.token_files import tokenizer_file
from ticketlens.session import new_run_dir


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are mostly boilerplate, too short or repetitive; a null text is too short."""
    return line_quality.keep_content(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Rows that share a doc_id stay or go together."""
    return simhash.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents without any text left go."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give all documents a slot in an order that interleaves the sources by weight; null is a source of its own."""
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and its slot in the mix: doc_id, slot, ids. A null text has no ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    words = lexicon.build_lexicon(docs, tokenizer, f"{new_run_dir(spark, 'lexicon')}/words.arrow")
    return lexicon.encode_documents(docs, words, tokenizer, keep=("slot",))


STAGES = [
    ("quality rules", keep_content),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeats),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is kept in the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
