"""Held-out accuracy of the fitted models, and their results for odd input."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from listenlab.llm import language, main_text, quality
from listenlab.llm.html_blocks import blocks_of

ODD = [(1, None), (2, ""), (3, "12 %% !"), (4, "the and of " * 20_000)]


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_model_on_documents_it_has_not_seen(spark):
    docs, ratings = spark.read.parquet(f"{_folder()}/documents.parquet"), quality.ratings_of(spark, _folder())
    model = quality.fit_grades(docs, ratings.where("doc_id % 5 <> 0"))
    found = quality.grade(docs, model).join(ratings.where("doc_id % 5 = 0"), "doc_id")
    right = {r.grade: r.share for r in found.groupBy("grade").agg(F.avg((F.col("selected") == (F.col("grade") == 2)).cast("int")).alias("share")).collect()}
    assert right[2] > 0.98 and right[1] > 0.95 and right[0] > 0.9
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    assert quality.grade(odd, model).count() == len(ODD)
    assert quality.select(odd.limit(0), model).count() == 0


def test_features_that_carry_weight_are_found_by_their_grades(spark):
    # Feature 7 is in poor documents only, -9 in all, and 5 in too few to tell.
    rows = [(0, [7, -9])] * 40 + [(2, [-9])] * 59 + [(0, [5, -9])]
    rows = spark.createDataFrame(rows, "grade int, features array<long>")
    assert quality.telling_features(rows, {0: 41, 2: 59}).tolist() == [7]


def test_without_ratings_every_text_is_selected(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    model = quality.fit_grades(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert {r.top_probability for r in quality.grade(docs, model).collect()} == {1.0}


def test_language_of_documents_it_has_not_seen(spark):
    found = language.document_languages(spark, _folder()).join(
        spark.read.parquet(f"{_folder()}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_of_odd_texts(spark):
    examples = spark.createDataFrame([(1, "the of and", "en"), (2, "le la des", None), (3, None, "fr")], "doc_id long, text string, lang string")
    model = language.fit_languages(examples)
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("x"))
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "en"}
    assert [r.doc_id for r in language.with_language(docs, model).collect()] == [4]
    nothing = language.fit_languages(examples.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_language_stage_keeps_unlabelled_documents(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    for lang in (None, "und"):
        unlabelled = docs.withColumn("lang", F.lit(lang).cast("string"))
        assert [r.doc_id for r in corpus_pipeline.known_language(spark, unlabelled, _folder()).collect()] == [4]


# A page made up for the test.
PAGE = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
<header class="site-header"><a href="/">Home page</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div id="cookie-notice"><p>We use cookies, accept them all.</p></div>
<div class="post-content"><h1>A title of things</h1><p>First  part &amp; some
words in it, and more.</p><p><b>Second part has signs &lt;b&gt; and more of them.<br><p>Third part ends it here.</p></div>
<section id="comments"><div class="comment"><p>I think this is a great article, really.</p></div></section>
<form><label>Name</label></form><footer>&copy; 2025</footer></body></html>"""


def test_main_text_of_pages(spark):
    given = spark.read.parquet(f"{_folder()}/pages.parquet").limit(300).select("page_id", "url", "html")
    made = spark.createDataFrame([(-1, None, PAGE), (-2, "u", None), (-3, "u", ""), (-4, "u", "<p"), (-5, "u", "</p></div>&bogus;")], given.schema)
    found = {r.page_id: r for r in main_text.extract(given.unionByName(made)).collect()}
    assert found[-1].text == "\n\n".join([
        "A title of things", "First part & some words in it, and more.", "Second part has signs <b> and more of them.",
        "Third part ends it here.",
    ])
    assert found[-1].n_chars == len(found[-1].text) and found[-2].text == found[-3].text == ""
    for row in given.where("html IS NOT NULL").limit(50).collect():
        assert found[row.page_id].text and "©" not in found[row.page_id].text


def test_text_after_icons_and_stray_quotes_is_kept():
    # Markup made up for the test.
    for odd in [
        "<svg-icon></svg-icon>", "<object-view name='x'></object-view>", "<svg/>", '<svg width="5" />', "<math/>",
        "<a title=Don't></a>", '<b title="5" wide"></b>', "<a href=/?q='x></a>", '<i title="open></i>',
        "<svg><text>no</text></svg>", '<script src="a"/>no</script>', '<img alt="no > no">', "<img alt = 'no > no'>",
    ]:
        page = f"<p>Before {odd}after</p><p>It's last.</p>"
        assert " ".join(b.text for b in blocks_of(page)) == "Before after It's last.", odd


def test_many_languages_share_one_sample(spark):
    examples = spark.range(40_000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "concat('l', id % 40) AS lang")
    sizes = [r["count"] for r in language.sample_texts(examples, texts_in_all=4000).groupBy("lang").count().collect()]
    assert len(sizes) == 40 and 3600 < sum(sizes) < 4400 and max(sizes) < 200
    few = language.sample_texts(examples.where("lang IN ('l1', 'l2')"), texts_per_language=800).groupBy("lang").count().collect()
    assert all(700 < r["count"] < 900 for r in few)
