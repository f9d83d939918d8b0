"""Turning raw documents into training tokens, stage by stage.

Every stage reads what the one before it wrote, so a run can be looked into
or taken up again at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import bpe, language, lines, mixing, near_texts
from roadflow.llm.common import read_table
from roadflow.session import join_path, scratch_path


# From this score on, the language found replaces the one given: of 9335 held-out
# texts with such a score, one was found to be in another language than its own.
CLEAR_SCORE = 0.8


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (without a letter), fill in the language
    where it is missing, and correct it where the text clearly is in another.
    It stays missing if no text has one to learn from."""
    model = language.train(docs, F.col("doc_id"))
    if model is None:
        return language.with_letters(docs)
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    clear = F.when(F.col("score") >= CLEAR_SCORE, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce(clear, "lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds. A document that loses
    all its lines stays as an empty text, which the mix then never takes."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_texts.one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    ranks = bpe.multilingual_ranks()
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks).drop("text")


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``. Each stage's
    result is a Parquet folder under the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = join_path(folder, f"{number}_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
