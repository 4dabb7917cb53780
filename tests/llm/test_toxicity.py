"""The toxicity network on made-up texts: held-out accuracy, whole texts, calibration and odd rows."""

from __future__ import annotations

import numpy as np

from touchline.llm.toxicity import Classifier, calibrate, drop_toxic, fit_classifier, learning_sample, train

# Words made up for the test; the stem "grumb" stands for an insult in all its forms.
CLEAN = [f"{a}{b}" for a in ("lor", "pas", "mik", "tel", "von", "rad") for b in ("um", "eta", "isk", "on", "ara", "ul")]
ENDINGS = ["le", "er", "ig", "ata", "on", "us", "ek", "im"]


def made_up(seed, n, length=60):
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    for _ in range(n):
        words, toxic = list(rng.choice(CLEAN, length)), int(rng.random() < 0.3)
        for _ in range(2 * toxic):
            words[rng.integers(length)] = "grumb" + "".join(rng.choice(ENDINGS, 2))
        texts.append(" ".join(words))
        labels.append(toxic)
    return texts, np.array(labels)


def test_held_out_accuracy_and_whole_texts():
    network = train(*made_up(1, 1500))
    texts, labels = made_up(2, 400)
    scores = np.array([network.score(t) for t in texts])
    assert ((scores >= 0.5) == labels).mean() > 0.98
    clean = " ".join(CLEAN * 3000)
    assert network.score(clean) < 0.5 < network.score(clean + " grumbleon grumberig " + clean)
    assert network.score(None) == network.score("") < 0.5


def test_one_class_or_none_gives_a_constant():
    assert train([], np.array([], int)).score("any words") == 0.5
    assert train(["a b"] * 9, np.zeros(9, int)).score("any words") < 0.1


def test_calibration_takes_the_widest_gap_with_fewest_errors():
    assert calibrate(np.array([0.1, 0.2, 0.8, 0.9]), np.array([0, 0, 1, 1])) == 0.5
    assert 0.2 < calibrate(np.array([0.1, 0.2, 0.3, 0.15]), np.array([0, 0, 1, 0])) < 0.3


def test_rejected_documents_go(spark):
    texts, labels = made_up(3, 1500)
    langs = [["xx", None][i % 7 == 0] for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, lang, i / 2) for i, (t, lang) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string, score double")
    marks = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)] + [(0, int(labels[0])), (None, 1), (5000, None)], "doc_id long, toxic int")
    classifier = fit_classifier(docs, marks)
    assert set(classifier.thresholds) == {"xx"}
    odd = [(None, None, None, None), (1, "", "xx", 0.5), (2, "grumbleon " * 50_000, "xx", 0.5), (2, "grumbleon " * 50_000, "xx", 0.5), (3, "lorum", "yy", 0.5), (3, "lorum", "yy", 0.5)]
    kept = drop_toxic(docs.unionByName(spark.createDataFrame(odd, docs.schema)), classifier)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert abs(len(rows) - 4 - (labels == 0).sum()) < 15
    assert sum(r.doc_id is None for r in rows) == 1 and sum(r.text == "lorum" for r in rows) == 2 and not any(r.text and "grumbleon grumbleon" in r.text for r in rows)
    empty = docs.limit(0)
    assert drop_toxic(empty, classifier).count() == 0
    assert isinstance(fit_classifier(empty, marks.limit(0)), Classifier)


def test_the_sample_has_whole_texts_of_any_length_up_to_its_size(spark):
    texts = {i: "word " * (30_000 if i % 3 == 0 else 10) for i in range(30)} | {40: None}
    docs = spark.createDataFrame([(i, t, "xx") for i, t in texts.items()] + [(1, texts[1], "xx")], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, toxic int")
    everything = learning_sample(docs, marks).collect()
    assert sorted(len(r.text) for r in everything) == sorted([*(len(t or "") for t in texts.values()), len(texts[1])])
    part = sum(len(r.text) for r in learning_sample(docs, marks, chars=600_000).collect())
    assert 450_000 <= part <= 600_000
