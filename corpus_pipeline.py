"""From raw documents to a training mix, in stages that each read what the one before has written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import items_found
from ridelake.llm.language import UNDETERMINED, fit_languages, language_of
from ridelake.llm.line_dedup import remove_repeated_lines
from ridelake.llm.mixing import mix_sources
from ridelake.llm.near_duplicates import near_duplicates
from ridelake.llm.queries import read
from ridelake.llm.session import fixed, join_checked, small_batches
from ridelake.plans.storage import new_run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go."""
    small_batches(spark)
    model = fit_languages(docs)
    return docs.where(language_of(model, F.col("text"))["lang"] != UNDETERMINED).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has.

    ``whole_text`` is the text before, where lines were removed. A document that has nothing else is left without words: the
    next stage still tells near copies by it, then drops it.
    """
    small_batches(spark)
    left = remove_repeated_lines(docs.withColumn("whole_text", F.col("text")))
    changed = F.col("n_lines_removed") > 0
    n_chars = F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumns({"n_chars": n_chars, "whole_text": F.when(changed, F.col("whole_text"))}).select(*COLUMNS, "whole_text")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near-duplicates, of those that still have words.

    A near copy has lost the lines it shares with its original, and what is left of it resembles nothing, so documents are
    first compared by their whole texts, and the fragments of near copies go. Those that stay are compared by what is left
    of them: some are alike only without the lines that others have too.
    """
    left = docs.where(r"whole_text is null or text rlike '[^\\s]'")
    originals = _without_copies(left, near_duplicates(docs.select("doc_id", F.coalesce("whole_text", "text").alias("text"))))
    return _without_copies(originals, near_duplicates(originals.select("doc_id", "text"))).select(*COLUMNS)


def _without_copies(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``docs`` without those that have an earlier one of their class among them."""
    members = fixed(classes.where("n_copies > 1").select("doc_id", "class_id").join(docs.select("doc_id"), "doc_id"))
    firsts = members.groupBy("class_id").agg(F.min("doc_id").alias("first"))
    copies = fixed(members.join(firsts, "class_id").where("doc_id <> first").select("doc_id").distinct())
    return join_checked(docs, copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    small_batches(spark)
    found = items_found(read(spark, sf_dir, "benchmark"), F.col("text"))
    return docs.where(F.size(found) == 0).select(*COLUMNS)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that every source has its weight in the mix."""
    return mix_sources(docs).select(*COLUMNS, "epoch")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared folder and read again."""
    docs, folder = read(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
