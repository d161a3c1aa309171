"""Queries that apply the text operators to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.collocations import collocations
from ridelake.llm.decontamination import items_found
from ridelake.llm.html_text import extract_text
from ridelake.llm.language import fit_languages, language_of
from ridelake.llm.line_dedup import remove_repeated_lines
from ridelake.llm.mixing import mix_sources
from ridelake.llm.near_duplicates import near_duplicates
from ridelake.llm.personal_data import KINDS, find_personal_data, span_list
from ridelake.llm.quality_classifier import fit_quality, quality_of
from ridelake.llm.quality_rules import failed_rule, learn_rules, text_statistics
from ridelake.llm.session import fixed
from ridelake.llm.source_divergence import source_divergence
from ridelake.llm.url_filter import judge_urls
from ridelake.llm.web_archive import field, key_of, payload_digest, read_captures, write_archives
from ridelake.plans.storage import new_run_folder

#: Score from which a document is taken to be good.
GOOD_FROM = 0.3
#: Host, path and verdict of the URL rules.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(key: Column, folds: int) -> Column:
    """A stable fold of a document from its key, to hold documents out of training."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with classifiers fitted on three of four folds."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a training mix: key, source and repetition."""
    return mix_sources(read(spark, folder, "documents")).select("doc_id", "source", "epoch")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rule and verdict for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its words found."""
    found = items_found(read(spark, folder, "benchmark"), F.col("text"))
    leaks = read(spark, folder, "documents").select("doc_id", F.explode(found).alias("f"))
    return leaks.select("doc_id", F.col("f.item").alias("item_id"), "f.similarity")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document is in."""
    return near_duplicates(read(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line already says."""
    return remove_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text", "n_lines_removed")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document, and whether fixed limits and the learned rules keep it."""
    statistics = fixed(text_statistics(read(spark, folder, "documents").select("doc_id", "text")))
    rules = learn_rules(statistics.join(read(spark, folder, "labels").select("doc_id", "quality"), "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = statistics.withColumns({"base_failed": failed, "failed_rule": failed_rule(rules)})
    kept = ~F.col("base_failed") & F.col("failed_rule").isNull()
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "failed_rule")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(span_list(*base), 256).alias("base_sha256"), span_list(*[k.name for k in KINDS]).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, folder, "pages").select("page_id", "url", extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, fitted on four of five folds of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    model = fit_quality(docs.where(~held_out).join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from web archives that hold each payload once."""
    pages, archives = read(spark, folder, "pages"), new_run_folder(spark, "archives")
    write_archives(pages, archives, key="page_id", url="url", payload="html")
    captures, kind = read_captures(spark, archives), pages.schema["page_id"].dataType
    response, again = F.col("response"), F.col("response.type") == "revisit"
    return captures.select(
        F.url_decode(field("metadata", "key")).cast(kind).alias("page_id"),
        F.when(again, field(response["fields"], "content-length").cast("long")).otherwise(F.octet_length(response["payload"])).alias("payload_bytes"),
        F.when(again, F.substring_index(response["digest"], ":", -1)).otherwise(payload_digest(response["payload"])).alias("payload_digest"),
        response["type"].alias("record_type"), key_of(response["refers_to"]).cast(kind).alias("refers_to"), F.col("uri").alias("url"),
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other the most."""
    return collocations(read(spark, folder, "documents"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their terms, and the leading terms of each source."""
    return source_divergence(read(spark, folder, "documents"))
