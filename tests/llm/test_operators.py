"""Each text operator on small tables made up for the test, against brute force or known answers."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelake.llm import queries, set_links
from ridelake.llm.decontamination import Items, items_found
from ridelake.llm.html_text import main_text
from ridelake.llm.language import fit_languages, language_of
from ridelake.llm.line_dedup import remove_repeated_lines
from ridelake.llm.mixing import mix_sources
from ridelake.llm.near_duplicates import near_duplicates
from ridelake.llm.personal_data import KINDS, find_personal_data, span_list
from ridelake.llm.quality_classifier import fit_quality, quality_of
from ridelake.llm.quality_rules import text_statistics
from ridelake.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "xx", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def edited():
    """Texts, copies with some words changed, exact copies, and rows without text."""
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = made_up_text(rng, 80).split()
        texts.append(" ".join(words))
        for changes in (0, 1, 2, 4):
            copy = list(words)
            for at in rng.sample(range(80), changes):
                copy[at] = "zzz" + str(at)
            texts.append(" ".join(copy))
    return [*texts, None, "", "  \n ", "one", "one", "two words"]


def brute_classes(texts):
    def runs(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets, root = [runs(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def test_near_duplicate_classes_equal_brute_force(spark, edited):
    found = {r.doc_id: r.class_id for r in near_duplicates(table(spark, edited)).collect()}
    assert [found[i] for i in range(len(edited))] == brute_classes(edited)


def test_no_table_of_links_takes_two_python_steps(spark, edited, monkeypatch):
    """Every Python step of a plan has a process of its own in each task, which takes memory as long as the executor runs."""
    plans, keep = [], set_links.fixed

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(set_links, "fixed", noted)
    near_duplicates(table(spark, edited))
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1


def test_later_similar_lines_go_short_ones_too(spark):
    line = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega end"
    near = line + " more"
    texts = [f"{line}\nshort line", f"first here is something else entirely\n{near}\n\nshort  line\nshort lines", line, None, ""]
    out = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert out == {0: (texts[0], 0), 1: ("first here is something else entirely\n\nshort lines", 2), 2: ("", 1), 3: (None, 0), 4: ("", 0)}


def test_variants_of_one_line_meet_through_it(spark):
    """Most variants are less than similar to each other, but similar to the line they were made from."""
    rng = random.Random(5)
    base = made_up_text(rng, 87).split()
    texts = []
    for i in range(90):
        words = list(base)
        for at in rng.sample(range(len(base)), i % 3 + 1):
            words[at] = f"changed{i}at{at}"
        texts.append(" ".join(words))
    texts.insert(40, " ".join(base))
    out = remove_repeated_lines(table(spark, texts)).where("n_lines_removed = 0").collect()
    assert {r.doc_id for r in out} == set(brute_classes(texts))
    assert len(out) < 70


def test_passages_with_few_edits_are_found(spark):
    rng = random.Random(2)
    items = [made_up_text(rng, n) for n in (14, 25, 59)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    words = items[1].split()
    words[3], words[17] = "changed", "Words"
    texts = [made_up_text(rng, 30) + " " + items[0].upper() + ". " + made_up_text(rng, 9), " ".join(words), items[2][:150], made_up_text(rng, 90), None, ""]
    found = table(spark, texts).select("doc_id", items_found(benchmark, F.col("text")).alias("f"))
    assert {r.doc_id: [x["item"] for x in r.f] for r in found.collect()} == {0: [0], 1: [1], 2: [], 3: [], 4: [], 5: []}


def test_a_shortened_passage_at_the_very_end_is_found():
    rng = random.Random(1)
    item = made_up_text(rng, 25)
    items, before = Items(pa.array([7]), pa.array([item])), made_up_text(rng, 25)
    cut = f"{before} {item.rsplit(' ', 1)[0]}"
    for texts in ([cut], [before, cut], [cut, None, ""]):
        row, found, similarity = items.find(pa.array(texts))
        assert (row.tolist(), found.tolist(), similarity.tolist()) == ([texts.index(cut)], [0], [0.96])


def test_languages_are_told_apart_on_documents_not_learned_from(spark, medium):
    out = queries.document_languages(spark, medium).join(queries.read(spark, medium, "documents"), "doc_id").where("held_out")
    assert out.where("lang_pred = lang").count() >= 0.98 * out.count()


def test_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = fit_languages(labelled)
    rows = table(spark, [None, "", "123 ... !", "the dog", "→ ٣"]).select(language_of(model, F.col("text")).alias("p")).collect()
    assert [r.p["lang"] for r in rows] == ["und", "und", "und", "en", "und"]


def test_quality_scores_order_documents_not_learned_from(spark, medium):
    labels = queries.read(spark, medium, "labels")
    rows = queries.document_quality(spark, medium).where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    good, poor = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > p for g in good for p in poor) > 0.95 * len(good) * len(poor)


def test_quality_of_empty_texts_is_a_probability(spark):
    model = fit_quality(spark.createDataFrame([("fine words here", 1), ("### $$$", 0), (None, 0), ("x", None)] * 5, "text string, quality int"))
    scores = [r.s for r in table(spark, [None, "", "fine words"]).select(quality_of(model, F.col("text")).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)


def test_mix_meets_its_budget_and_repetition_limit(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('w ', 10) text", "if(id % 10 = 0, 'small', 'large') source", "7 epoch")
    drawn = mix_sources(docs, most_epochs=2.0)
    counts = {r.source: r["count"] for r in drawn.groupBy("source").count().collect()}
    assert sum(counts.values()) == pytest.approx(4000, abs=2)
    assert counts["small"] == pytest.approx(800, abs=2)
    assert drawn.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mix_sources(docs.limit(0)).count() == 0


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    urls = ["http://A.Example.org/es/1?q", "http://example.org/en/12", "http://notexample.org/es/1", "http://x.com/de/#a", "http://x.com", None, "no scheme", "http://x.org/"]
    pages = spark.createDataFrame(enumerate(urls), "page_id long, url string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert out == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("notexample.org", "/es/1", "org/", "allow"), 3: ("x.com", "/de/", "com/de/", "block"), 4: ("x.com", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("x.org", "/", "org/", "allow"),
    }


def test_personal_data_spans(spark):
    # All of this data is made up; the card and account numbers are published examples.
    texts = ["mail ab.c@mail.example.com, é 10.0.0.255 or 10.0.0.256", "4111 1111 1111 1111 and 4111111111111112", "+1 (555) 010-0000 IBAN GB82 WEST 1234 5698 7654 32", None, "1" * 5000 + " a@b.c_d@e.f"]
    out = find_personal_data(table(spark, texts)).select("doc_id", span_list(*[k.name for k in KINDS]).alias("s"))
    assert [r.s for r in out.orderBy("doc_id").collect()] == [
        "email:5:26,ip:30:40", "card:0:19", "phone:0:17,iban:23:50", "", "email:5001:5006,email:5006:5012",
    ]


def test_account_numbers_end_where_their_country_says(spark):
    # The account numbers are published examples; the text around them is made up.
    german, british, belgian = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE68 5390 0754 7034"
    texts = [f"{british} Please pay", f"{german} BIC COBADEFF", f"{german} {british} {belgian} 2024", f"{german}1", "DE88 3704 0044 0532 0130 00 A"]
    out = find_personal_data(table(spark, texts)).select("doc_id", F.transform("iban", lambda x: F.array(x["start"], x["end"])).alias("s"))
    found = [[texts[r.doc_id][a:b] for a, b in r.s] for r in out.orderBy("doc_id").collect()]
    assert found == [[british], [german], [german, british, belgian], [], []]


def test_repeated_words_and_lines_are_counted(spark):
    rows = text_statistics(table(spark, ["a b c x a b c\na b c x a b c", "a a a a", "one", None, "é #1\n\n\n"])).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == [(14, 14, 0, 1, 14), (4, 4, 0, 0, 4), (1, 3, 0, 0, 0), (0, 0, 0, 0, 0), (2, 3, 1, 0, 0)]


def test_page_text_is_the_article():
    page = "<title>t</title><nav><a>menu</a></nav><div class='ad'>Buy this now, it is cheap</div><article><h1>Head &amp; more</h1><p>One<br>two<p>x</article><footer>f</footer>"
    assert main_text(page) == "Head & more\nOne two\nx"
    assert main_text("<div id=sidebar>links</div><p>Only   text</p><script>var a='<p>'</script>") == "Only text"
    assert main_text(None) == main_text("") == ""


def test_class_names_and_comments_do_not_empty_a_page():
    post = "<div class='post'><p>The post itself.</p></div>"
    assert main_text(f"{post}<article class='comment-body'><p>A reader's comment</p></article>") == "The post itself."
    for around in ("body class='no-sidebar'", "body class='header-fixed'", "main class='overflow-hidden share'", "div class='has-sidebar'", "div aria-hidden='false'"):
        assert main_text(f"<{around}>{post}</{around.split()[0]}>") == "The post itself."
    for around in ("div hidden", "div class='a hidden'", "main hidden", "p style='display: none'", "div aria-hidden=true"):
        assert main_text(f"<{around}>unseen</{around.split()[0]}><p>seen</p>") == "seen"


def test_every_part_of_an_article_without_its_own_element_is_kept():
    skipped = "<ul class='related'><li>a</li><li>b</li><li>c</li></ul><aside>d</aside><form>e</form>"
    menu = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(5))
    long = "A paragraph of the article that is long enough to fill more than a printed line of text."
    page = f"<ul>{menu}</ul><h1><a href='/'>Head</a></h1><p>{long}</p><p>Short.</p>{skipped}<p>End.</p><ul>{menu}</ul><p>{long}</p><ul>{menu}</ul><p>Imprint</p>"
    topics = [f"Topic {i}" for i in range(5)]
    assert main_text(page).split("\n") == ["Head", long, "Short.", "End.", *topics, long]


def test_given_pages_keep_their_article_without_its_tags(spark, medium):
    for row in queries.read(spark, medium, "pages").select("html").collect():
        assert main_text(row.html.replace("<article>", "<div>").replace("</article>", "</div>")) == main_text(row.html) != ""
