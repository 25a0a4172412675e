"""Language identification on texts made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.language import DOMAIN, identify_language, page_languages, page_texts

WORDS = {"en": "the river and garden with stone", "de": "der Fluss und Garten mit Stein", "fr": "la rivière et jardin avec pierre"}


def made_up(rng, language, n):
    return " ".join(rng.choice(WORDS[language].split(), n))


def test_words_outweigh_wrong_declarations_and_hosts_decide_short_texts(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        true = ("en", "de", "fr")[i % 3]
        declared = "en" if i % 10 == 0 else (None if i % 7 == 0 else true)
        rows.append((i, made_up(rng, true, 40), declared, f"www.{true}.example", "old"))
    rows += [(1000, "12345", None, "www.de.example", None), (1001, "12345", None, "www.fr.example", None)]
    rows += [(1002, None, "en", "www.en.example", None), (1003, "", None, None, None), (None, "der Fluss " * 30_000, None, None, None), rows[1], rows[1]]
    table = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, language string")
    found = identify_language(table, F.col("text"), declared=F.col("declared"), host=F.col("host")).collect()
    assert len(found) == len(rows)
    languages = {r.doc_id: r.language for r in found}
    assert all(languages[i] == ("en", "de", "fr")[i % 3] for i in range(600))
    assert (languages[1000], languages[1001], languages[1002], languages[1003], languages[None]) == ("de", "fr", None, None, "de")


def test_every_declared_language_is_told_apart(spark):
    """150 languages made up for the test, the later ones with fewer texts."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(150):
        words = [f"{chr(97 + k % 26)}{k}x{i}" for i in range(30)]
        rows += [(f"l{k:03}", f"l{k:03}" if i else None, " ".join(rng.choice(words, 25))) for i in range(12 - k // 20)]
    table = spark.createDataFrame(rows, "true string, declared string, text string")
    found = identify_language(table, F.col("text"), declared=F.col("declared")).collect()
    assert len(found) == len(rows) and all(r.language == r.true for r in found)


def test_nothing_declared_or_no_rows(spark):
    table = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [r.language for r in identify_language(table, F.col("text")).collect()] == [None]
    assert identify_language(table.limit(0), F.col("text"), declared=F.lit("en")).collect() == []


def test_columns_of_any_name_pass_through(spark):
    names = ["_text", "_host", "_host_n", "_declared_key", "row", "host", "share", "a.b"]
    rows = [tuple(f"{n}{i}" for n in names) + ("the river and garden",) for i in range(5)]
    table = spark.createDataFrame(rows, [*names, "text"])
    found = identify_language(table, F.col("text"), declared=F.lit("en"), host=F.col("host"))
    assert found.columns == [*table.columns, "language", "chance"]
    assert sorted(tuple(r)[:-2] for r in found.collect()) == rows and {r.language for r in found.collect()} == {"en"}


def test_pages(spark, tmp_path):
    """Pages made up for the test: words only in entities and between markup, and hosts that tell where words don't."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        true = ("en", "de", "fr")[i % 3]
        text = made_up(rng, true, 30).replace("è", "&egrave;").replace(" ", " <b>", 1)
        lang = f' lang="{true.upper()}"' if i % 4 else ""
        rows.append((i, f"https://user@www{i % 5}.site.{true}:80/x?y", f"<!-- the --><html{lang}><style>the and the</style><p>{text}</b></p></html>"))
    rows += [(900, "http://new.site.fr/", "<p>2024</p>"), (901, None, None), (902, "http://www.shop.co.uk", "<html lang=en>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in page_languages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and all(found[i].language == ("en", "de", "fr")[i % 3] for i in range(300))
    assert (found[900].language, found[901].language, found[902].language) == ("fr", None, None)
    assert (found[1].declared, found[0].declared, found[1].host) == ("de", None, "www1.site.de")


def test_text_and_domain_of_a_page(spark):
    rows = [("a.b.shop.co.uk", "caf&eacute; &amp; bar<br>th&#233;"), ("www.site.fr", "<SCRIPT>x</script >y"), ("localhost", None)]
    table = spark.createDataFrame(rows, "host string, page string")
    found = table.select(F.regexp_extract("host", DOMAIN, 1), page_texts(F.col("page"))).collect()
    assert [tuple(r) for r in found] == [("shop.co.uk", "café & bar thé"), ("site.fr", " y"), ("", None)]
