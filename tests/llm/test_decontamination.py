import re

import pytest

from reelrank.llm import decontamination as dc

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
DOCS = [
    (1, f"before {PASSAGE.upper()}, after"),
    (2, PASSAGE.replace("five", "5ive")),
    (3, PASSAGE.replace("six", "six extra")),
    (4, None),
    (5, ""),
    (5, "short item here and short item again"),
    (None, PASSAGE.replace(" ", "--")),
    (6, f"{PASSAGE} {PASSAGE} the the the " + "the " * 5000),
    (7, "one two three four five"),
    (7, "one two three four five"),
]
ITEMS = [(10, PASSAGE), (9, "Short item"), (9, "item again"), (None, "the the"), (3, None), (4, "")]


def brute_force(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            window = w[k : k + 10]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("items", [ITEMS, ITEMS[:1], ITEMS[4:], []])
def test_exact_matches_equal_brute_force(spark, items):
    docs = spark.createDataFrame([(i, t, 0) for i, t in DOCS], "doc_id long, text string, terms int")
    found = dc.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = [(i, *brute_force(t, items)) for i, t in DOCS]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r.items)) for r in found)


def test_proximity_allows_a_word_between(spark):
    docs = spark.createDataFrame([(3, DOCS[2][1]), (2, DOCS[1][1])], "doc_id long, text string")
    item = spark.createDataFrame([(10, " ".join(PASSAGE.split()[:10]))], "item_id long, text string")
    found = {r.doc_id: (r.items, r.near_items) for r in dc.find_benchmark_text(docs, item).collect()}
    assert found == {3: ([], ["10"]), 2: ([], [])}


def test_contaminated_documents_go(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, row_key string")
    kept = dc.drop_contaminated(docs, spark.createDataFrame(ITEMS[:1], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "4", "5", "5", "7", "7"]


def test_a_benchmark_searched_in_parts_gives_the_same_rows(spark):
    items = spark.createDataFrame(ITEMS + [(20 + i, " ".join(PASSAGE.split()[i:])) for i in range(9)], "item_id long, text string")
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    whole, parts = (sorted(map(str, dc.find_benchmark_text(docs, items, part_bytes=n).collect())) for n in (1 << 20, 60))
    assert whole == parts and len(whole) == len(DOCS)
    assert dc.find_benchmark_text(docs.where("false"), items, part_bytes=60).count() == 0
