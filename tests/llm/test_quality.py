import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from reelrank.llm import quality_model as qm
from reelrank.llm import quality_rules as qr
from reelrank.sources.tables import load


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:]))
    count = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rule_statistics_equal_brute_force(spark, odd):
    docs = load(spark, odd, "documents").select("doc_id", "text")
    extra = [(-1, "a a a a a"), (-2, " \n\t"), (-3, "x\nx\n\n x\nx y z x y z\n"), (-4, None), (-5, "é漢 " * 30_000), (-6, "a b c")]
    docs = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    texts = [r.text for r in docs.collect()]
    found = qr.apply_rules(docs).collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == list(map(statistics, texts))
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in found)
    assert not any(r.kept and (r.base_failed or r.failed_rules) for r in found)
    assert qr.apply_rules(docs.where("false")).count() == 0


def test_rules_run_without_user_functions(spark, sf0001):
    plan = qr.apply_rules(load(spark, sf0001, "documents"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_ordinary_text_of_many_languages_stays(spark):
    texts = {
        "it": "La casa che abbiamo visto ieri si trova vicino al fiume e non è molto grande, ma il giardino della famiglia è più bello di quelli del paese.",
        "pt": "O menino que mora perto da escola não gosta de acordar cedo, mas a mãe dele diz que o café da manhã com a família é importante para todos.",
        "ru": "Мы долго шли по узкой дороге и не знали, что за лесом начинается деревня, где живёт старый друг отца и его большая семья с детьми.",
        "el": "Το παλιό σπίτι δίπλα στο ποτάμι είναι μικρό αλλά ο κήπος του μένει πράσινος όλο τον χρόνο και τα παιδιά παίζουν εκεί κάθε απόγευμα.",
    }
    rows = [(k, " ".join(f"{t} {i}." for i, t in enumerate([t, " ".join(reversed(t.split())), " ".join(sorted(t.split()))]))) for k, t in texts.items()]
    found = qr.apply_rules(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: (r.failed_rules, r.kept) for r in found} == {k: ([], True) for k in texts}


def test_rules_follow_the_labels(spark, sf001):
    labels = load(spark, sf001, "labels").dropDuplicates(["doc_id"])
    rows = qr.apply_rules(load(spark, sf001, "documents")).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95


def test_gradients_equal_finite_differences():
    x, first = qm.passages(pa.array(["ab c " * 300, "", "X! " * 90, None]))
    labels, weight, model = np.array([1.0, 0, 0, 1]), np.ones(4), qm.AttentionModel.random()
    for name in ("encoder", "content", "gate", "attention", "output"):
        setattr(model, name, getattr(model, name).astype(float))

    def loss():
        y = model.score(x, first)
        return -np.mean(labels * np.log(y) + (1 - labels) * np.log(1 - y))

    for w, d in zip(model.weights(), model.gradients(x.astype(float), first, labels, weight)):
        at = np.unravel_index(np.abs(d).argmax(), d.shape)
        before = w[at]
        w[at] = before + 1e-5
        up = loss()
        w[at] = before - 1e-5
        down = loss()
        w[at] = before
        assert abs((up - down) / 2e-5 - d[at]) < 1e-4 * max(1, abs(d[at]))


def test_held_out_accuracy(spark, sf001):
    docs, labels = load(spark, sf001, "documents"), load(spark, sf001, "labels")
    scored = qm.score_documents(docs, qm.train(docs, labels)).join(labels.dropDuplicates(["doc_id"]), "doc_id")
    rows = scored.where(qm.held_out(scored["doc_id"])).collect()
    assert len(rows) > 50 and np.mean([(r.score >= 0.7) == (r.quality == 1) for r in rows]) > 0.95


def test_random_letters_score_below_the_originals(spark, sf001):
    docs, labels = load(spark, sf001, "documents"), load(spark, sf001, "labels")
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where(qm.held_out(docs["doc_id"])).select("text").toArrow()["text"].combine_chunks()
    model = qm.train(docs, labels)
    before, after = (model.score(*qm.passages(t)) for t in (good, qm.scrambled(good, np.random.default_rng(9))))
    assert len(good) > 50 and np.mean(before >= 0.7) > 0.95 and np.mean(after < 0.5) > 0.9


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "x" * 100_000, "c"), (2, "one two", "d")], "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.s for r in qm.score_documents(docs, qm.train(docs, none), "s").collect()] == [0.5] * 4
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (5, None)], "doc_id long, quality int")
    scores = [r.s for r in qm.score_documents(docs, qm.train(docs, labels), "s").collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert qm.drop_low_quality(docs, labels).columns == docs.columns
    assert qm.drop_low_quality(docs.where("false"), labels).count() == 0


def test_labels_learned_from_exclude_the_held_out_quarter(spark):
    rows = spark.range(1000).toDF("id")
    found = {r.id: r.h for r in rows.select("id", qm.held_out(rows["id"]).alias("h")).collect()}
    assert found == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(1000)}
