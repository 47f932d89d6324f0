"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage is written as Parquet and read again by the next, so a stopped run
loses one stage at most and no stage computes another's work twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from segmentkit.llm.bpe import encode_and_decode, word_tokenizer
from segmentkit.llm.mixing import repeat_by_mix
from segmentkit.llm.quality import keep_good
from segmentkit.llm.simhash import keep_one_of_each
from segmentkit.llm.word_repeats import cut_repeats
from segmentkit.session import job_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that an earlier one holds."""
    return cut_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_by_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their BPE token ids and the text that these decode to."""
    return encode_and_decode(docs, word_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the stages' results stay in the shared workspace."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{job_folder(spark, sf_dir, 'corpus')}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
