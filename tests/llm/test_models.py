import random

import numpy as np
import pytest

from eventlens.llm import language_id, toxicity
from eventlens.llm.language_id import ByteNetwork, document_languages, identify_languages
from eventlens.llm.toxicity import score_texts, train_weights


def test_insults_are_learnt_from_labels(spark):
    rng = random.Random(2)
    words = ["the", "of", "tree", "house", "walks", "green", "seven"]
    rows = [(" ".join(rng.choices(words, k=40) + ["blockhead"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(600)]
    weights = train_weights(spark.createDataFrame(rows + [(None, 1), ("tree", None)], "text string, label int"))
    # eight words make up to 120 features, and most of them say nothing
    assert 0 < np.count_nonzero(weights) < 60
    texts = spark.createDataFrame([(1, "a Blockhead"), (2, "the tree"), (3, None), (None, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(texts, weights).collect()}
    assert scores[1] > 0.5 > 0.3 > scores[2] and scores[3] == scores[None]


def test_rare_insults_are_learnt_across_parts(spark, monkeypatch):
    # made-up texts: no part of them holds enough documents with the rare insult to learn it alone
    monkeypatch.setattr(toxicity, "PART_ROWS", 300)
    rng = random.Random(5)
    words = ["the", "of", "tree", "house", "walks", "green", "seven"]
    insult = lambda k: ["numskull"] if k % 440 == 0 else ["blockhead"] if k % 4 == 0 else []
    rows = [(" ".join(rng.choices(words, k=40) + insult(k)), int(k % 4 == 0)) for k in range(3400)]
    rng.shuffle(rows)
    weights = train_weights(spark.createDataFrame(rows, "text string, label int"))
    plain = " ".join(words * 5)
    texts = spark.createDataFrame([(1, f"{plain} numskull"), (2, f"{plain} blockhead"), (3, plain)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(texts, weights).collect()}
    assert scores[1] > 0.5 > scores[3] and scores[2] > 0.5


def test_gradients_equal_finite_differences():
    network = ByteNetwork(3)
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    rng = np.random.default_rng(1)
    windows, label = rng.integers(1, 256, (64, 5)), np.array([0, 1, 2, 1, 0])

    def loss():
        p = network.log_odds(windows)
        p = p - np.log(np.exp(p).sum(axis=2, keepdims=True))
        return -p[:, np.arange(5), label].mean()

    gradients = network.gradients(windows, label)
    for name, w in network.w.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), w.shape)
        w[at] += 1e-3
        up = loss()
        w[at] -= 2e-3
        down = loss()
        w[at] += 1e-3
        assert gradients[name][at] == pytest.approx((up - down) / 2e-3, rel=2e-2, abs=1e-4)


def test_texts_without_letters_have_no_language(spark):
    texts = spark.createDataFrame([(1, "12 %"), (2, None), (3, ""), (4, "a")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(texts, ByteNetwork(1), ["en"]).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en"}


def test_held_out_languages(spark, small):
    truth = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, small).join(truth, "doc_id").where("held_out and lang_pred <> 'und'")
    assert found.where("lang = lang_pred").count() >= 0.9 * found.count()


def test_weights_do_not_depend_on_the_number_of_tasks(spark, monkeypatch):
    # made-up texts in about eight parts, one text many times
    monkeypatch.setattr(toxicity, "PART_ROWS", 300)
    rng = random.Random(9)
    words = [f"w{k}" for k in range(60)]
    rows = [(" ".join(rng.choices(words, k=30) + ["blockhead"] * (k % 3 == 0)), int(k % 3 == 0)) for k in range(1800)] + [("copy of w1", 0)] * 600
    texts = spark.createDataFrame(rows, "text string, label int")
    key, found = "spark.sql.files.minPartitionNum", []
    try:
        for tasks in 1, 4, 64:
            spark.conf.set(key, tasks)
            found.append(train_weights(texts.repartition(tasks)))
    finally:
        spark.conf.unset(key)
    assert np.count_nonzero(found[0]) > 3
    for other in found[1:]:
        np.testing.assert_allclose(other, found[0], rtol=1e-9, atol=1e-12)


def test_languages_of_copies_are_learnt_from_a_bounded_sample(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_STEPS", 5)
    seen = []
    monkeypatch.setattr(ByteNetwork, "fit", lambda network, windows, label: seen.append(windows.shape[1]))
    rows = [("the same text in every row", "en")] * 3000 + [("un texte", "fr")]
    _, languages = language_id.train_network(spark.createDataFrame(rows, "text string, lang string"))
    assert languages == ["en", "fr"] and seen == [2]
    network, languages = language_id.train_network(spark.createDataFrame(rows, "text string, lang string").limit(0))
    assert languages == ["und"]


def test_unlabelled_texts_are_dropped_before_the_join_shuffles(spark, tmp_path, monkeypatch, capsys):
    spark.sql("select id as doc_id, 'a tree' as text from range(20)").write.parquet(f"{tmp_path}/documents.parquet")
    spark.sql("select id as doc_id, 0 as toxic from range(5)").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "train_weights", lambda texts: texts.where("label in (0, 1)").explain() or np.zeros(1 << toxicity.BITS))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert toxicity.document_toxicity(spark, str(tmp_path)).count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "might_contain" in capsys.readouterr().out
