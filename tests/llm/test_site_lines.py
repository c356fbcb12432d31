import math
import random

from reelrank.llm import site_lines


def test_lines_of_many_pages_go_and_copies_do_not_count(spark):
    pages = [(i, f"Menu\n\nthe only article about subject {i}, long enough\n Footer ", "a") for i in range(20)]
    pages += [(100 + i, "copied article with a long line\ncopied end", "a") for i in range(50)]
    pages += [(200, "Menu\nFooter", "a"), (201, "Menu\nelsewhere on another site", "b"), (202, None, "a"), (203, "", None)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string").selectExpr("*", "1 as lines", "2 as kept")
    kept = site_lines.drop_boilerplate(docs)
    assert kept.columns == docs.columns
    text = {r.doc_id: r.text for r in kept.collect()}
    assert len(text) == len(pages)
    assert text[3] == "\nthe only article about subject 3, long enough"
    assert text[120] == "copied article with a long line\ncopied end"
    assert text[200] == "Menu\nFooter" and text[201] == "Menu\nelsewhere on another site" and text[202] is None and text[203] == ""


def test_the_ratio_is_relative_to_the_site(spark):
    lines = lambda site, n, share: [(i, f"{'same' if i < share else f'other {i}'}\nlong line number {i} of this page", site) for i in range(n)]
    docs = spark.createDataFrame(lines("small", 40, 6) + lines("large", 400, 6), "doc_id long, text string, source string")
    dropped = site_lines.clean_lines(docs).where("n_dropped > 0").select("doc.source").distinct().collect()
    assert [r.source for r in dropped] == ["small"]
    assert site_lines.drop_boilerplate(docs.where("false")).count() == 0


def test_a_repeated_line_may_be_the_longest(spark):
    notice = "this long notice about cookies stands on every page of the site and is longer than all else"
    docs = spark.createDataFrame([(i, f"{notice}\nshort text {i}", "a") for i in range(30)], "doc_id long, text string, source string")
    assert sorted(r.text for r in site_lines.drop_boilerplate(docs).collect()) == sorted(f"short text {i}" for i in range(30))


def test_a_line_on_a_twelfth_of_a_large_site_goes(spark):
    pages = [(i, f"{'Subscribe now' if i % 25 < 2 else f'opening {i}'}\ntext number {i}", "a") for i in range(500)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    assert site_lines.clean_lines(docs).where("n_dropped = 1").count() == 40


def test_pages_of_boilerplate_alone_are_marked(spark):
    pages = [(i, f"Menu\nFooter\ntext number {i}", "a") for i in range(20)]
    pages += [(20, "Menu", "a"), (21, "Footer\n\nMenu", "a"), (22, " \n", "a"), (23, None, "a"), (24, "Menu", "b")]
    cleaned = site_lines.clean_lines(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    assert sorted(r.doc_id for r in cleaned.where("only_boilerplate").select("doc.doc_id").collect()) == [20, 21]


def test_small_sites_lose_notices_but_not_shared_text(spark):
    pages = [(i, f"All rights reserved\nthe text of page {i}", "four") for i in range(4)]
    pages += [(10 + i, f"a sentence in two versions\nversion {i}", "two") for i in range(2)] + [(20, "alone\non its site", "one")]
    cleaned = site_lines.clean_lines(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    assert sorted(r[0] for r in cleaned.where("n_dropped > 0").select("doc.doc_id").collect()) == [0, 1, 2, 3]


def test_dropped_lines_equal_brute_force(spark):
    rng = random.Random(5)
    pages = [(i, "\n".join([f"own line {i}", *(f"line {k}" for k in range(12) if rng.random() < k / 40)]), rng.choice("abc")) for i in range(150)]
    kept = {}
    for site in "abc":
        texts = {t for _, t, s in pages if s == site}
        n, z = len(texts), site_lines.CERTAINTY
        for line in {x for t in texts for x in t.split("\n")}:
            on = sum(line in t.split("\n") for t in texts)
            low = (on / n + z * z / (2 * n) - z * math.sqrt(on / n * (1 - on / n) / n + z * z / (4 * n * n))) / (1 + z * z / n)
            kept[site, line] = on < 3 or low <= 0.05
    assert len(set(kept.values())) == 2
    cleaned = site_lines.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    want = {i: "\n".join(x for x in t.split("\n") if kept[s, x]) for i, t, s in pages}
    assert {r.doc_id: r.text for r in cleaned} == want
