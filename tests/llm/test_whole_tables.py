"""All text queries on empty tables, and the corpus pipeline as a whole. The texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelake.llm import queries
from ridelake.llm.quality_rules import STATISTICS, learn_rules
from ridelake.llm.session import BATCH_BYTES, fixed

TABLES = ("documents", "pages", "labels", "benchmark")
ALL = (
    queries.document_languages, queries.mixed_documents, queries.page_verdicts, queries.benchmark_leaks, queries.document_quality, queries.document_classes,
    queries.document_quality_rules, queries.document_personal_data, queries.page_texts, queries.documents_without_repeated_lines,
    queries.archived_pages, queries.document_collocations, queries.document_source_divergence, corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        queries.read(spark, small, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", ALL, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_models_without_training_rows_answer(spark, small, empty):
    from ridelake.llm.language import fit_languages, language_of
    from ridelake.llm.quality_classifier import fit_quality, quality_of

    none = queries.read(spark, empty, "documents").withColumn("quality", F.lit(1))
    text = spark.createDataFrame([("some words",), (None,)], "text string")
    rows = text.select(language_of(fit_languages(none), F.col("text")).alias("l"), quality_of(fit_quality(none), F.col("text")).alias("q")).collect()
    assert [(r.l.lang, r.l.score, r.q) for r in rows] == [("und", 0.0, 0.5)] * 2


def test_a_planted_rule_is_learned(spark):
    """Documents of words of more than nine letters are poor; nothing else tells them apart."""
    rng = random.Random(1)
    rows = [(*[rng.uniform(0, 1) if s != "word_length" else 3 + 9 * (i % 100) / 100 for s in STATISTICS], int(3 + 9 * (i % 100) / 100 <= 9)) for i in range(3000)]
    rules = learn_rules(spark.createDataFrame(rows, ", ".join(f"{s} double" for s in STATISTICS) + ", quality int"))
    assert rules and rules[0][0].statistic == "word_length" and rules[0][0].above and 8.5 < rules[0][0].threshold < 9.5


def test_python_gets_few_long_texts_at_a_time(spark, empty):
    """Both in the tables that a stage computes itself and in its result, which the caller writes."""

    @F.arrow_udf("long")
    def together(column: pa.Array) -> pa.Array:
        return pa.array([column.nbytes] * len(column))

    sizes = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text")).select(together("text").alias("n"))
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert fixed(sizes).agg(F.max("n")).first()[0] < 2 * BATCH_BYTES
    corpus_pipeline.keep_known_languages(spark, queries.read(spark, empty, "documents"), empty)
    assert sizes.agg(F.max("n")).first()[0] < 2 * BATCH_BYTES


def test_the_pipeline_keeps_one_of_near_copies_and_no_fragment(spark, tmp_path):
    rng = random.Random(7)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(30))
    original = [line() for _ in range(14)]
    copies = ["\n".join(original)]
    for n in range(5):
        copy = list(original)
        copy[n] = line()
        copies.append("\n".join(copy))
    texts = copies + ["\n".join(line() for _ in range(5)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "xx", f"s{i % 2}", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[-1].split("\n")[2])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {0, *range(6, len(texts) - 1)} and all(left[i] == texts[i] for i in left)


def test_documents_alike_without_their_repeated_lines_are_near_duplicates(spark, tmp_path):
    """Two documents have the same words after different notices, with other line breaks. The notices are in an earlier document."""
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]
    notices, body = [" ".join(words(30)) for _ in range(6)], words(120)
    broken = lambda first: [" ".join(body[max(a, 0) : a + 30]) for a in range(first - 30, 120, 30)]
    texts = ["\n".join(x) for x in (notices, notices[:3] + broken(30), notices[3:] + broken(15), [" ".join(words(40))])]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = corpus_pipeline.keep_one_of_each_class(spark, lines, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in left} == {0: texts[0], 1: "\n".join(broken(30)), 3: texts[3]}
