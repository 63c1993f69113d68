"""Toxicity scores: accuracy on held-out texts, made up for the tests with invented insults."""

import random
import tracemalloc

import numpy as np

from ratekit.llm.toxicity import THRESHOLD, WordMachine, _NORM, toxicity_report, train_machine, triples

INSULTS = ["grumblewort", "snorfle", "quibbet"]


def texts(n, seed=1):
    rng = random.Random(seed)
    common = ["".join(rng.choice("aeioulrstnm") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    for i in range(n):
        words = [rng.choice(common) for _ in range(rng.randrange(20, 90))]
        if toxic := i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield i, " ".join(words), int(toxic)


def test_held_out_texts_are_told_apart(spark):
    rows = list(texts(600))
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None), (9001, ""), (None, "x"), (9002, "so Snor.fle, GRUMBLE-wort and quib_bet")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_report(documents, labels).collect()}
    hard = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert len(hard) > 150 and np.mean([p == y for p, y in hard]) > 0.97
    assert got[9000].score == got[9001].score < THRESHOLD
    assert got[9002].predicted == 1  # inserted characters
    assert len(got) == 604


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity_report(documents, labels).collect()} == {0}
    assert toxicity_report(documents.limit(0), labels).count() == 0


def test_folded_weights_equal_the_kernel_machine():
    machine = train_machine({b"snorfle": 3, b"quibbet": 2}, [b"stone", b"river", b"cloud"])
    text = b"a snorfled\tQuibbet  of river stones"
    want = []
    for word in text.split():
        feature, weight = triples(word)
        want.append((machine.weights[feature] * weight).sum() + machine.offset)
    assert np.allclose(machine.scores(text), want, atol=1e-4)
    assert machine.scores(b" \n").size == 0
    assert np.allclose(machine.top(text, piece=9)[0], max(want), atol=1e-4)
    assert isinstance(machine, WordMachine) and len(_NORM) == 65


def test_training_keeps_no_table_of_all_triples():
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("aeioulrstnm") for _ in range(rng.randrange(4, 10))).encode() for _ in range(2000)})
    tracemalloc.start()
    train_machine(dict.fromkeys(words[::10], 2), [w for i, w in enumerate(words) if i % 10])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20
