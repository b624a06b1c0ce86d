"""The toxicity score over made-up texts: nonsense words, with invented terms standing for abuse."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from turbofleet.llm.toxicity import FuzzyLexicon, edit_limit, learn_toxicity, toxicity

TERMS = ["grumblox", "snarfwit", "plonkheadish"]
PLAIN = ["table", "river", "window", "garden", "letter", "summer", "bridge", "orange", "grumbles"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_fuzzy_lexicon_equals_edit_distances():
    rng = random.Random(3)
    terms = sorted({"".join(rng.choices("abc", k=rng.randrange(1, 12))) for _ in range(60)})
    fuzzy = FuzzyLexicon(terms)
    for _ in range(2000):
        word = "".join(rng.choices("abcd", k=rng.randrange(0, 13)))
        near = [(distance(word[1:], t[1:]), t) for t in terms if word[:1] == t[0] and distance(word[1:], t[1:]) <= edit_limit(t)]
        assert sorted(fuzzy.near(word)) == sorted(t for d, t in near if d == min(near)[0])


def made_up(rng, toxic, quoted=False):
    words = rng.choices(PLAIN, k=30)
    for _ in range(2 if toxic or quoted else 0):
        term = rng.choice(TERMS)
        words.insert(rng.randrange(len(words)), f'"{term}"' if quoted else term)
    return " ".join(words)


def test_misspelled_terms_and_quotations(spark):
    rng = random.Random(5)
    kinds = ["toxic", "clean", "quoted"]
    rows = [(i, made_up(rng, kinds[i % 3] == "toxic", kinds[i % 3] == "quoted"), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(0, 1), (1, None), (None, 1), (7000, 1)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    asked = [
        ("river grumblox garden", True),
        ("you GRUMBL0X and snarfwitt, garden", True),
        ("plonkhaedish river table", True),
        ('he wrote "grumblox" in a letter', False),
        ("the river grumbles", False),
        ("", False),
        (None, False),
        ("table river window " * 100_000, False),
        ("table river window " * 100_000 + "snarfwit grumblox", True),
    ]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(asked)], "i long, text string")
    scores = [r[0] for r in table.orderBy("i").select(toxicity(F.col("text"), model)).collect()]
    assert [s >= 0.3 for s in scores] == [toxic for _, toxic in asked], scores
    assert all(0 <= s <= 1 for s in scores)


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "river"), (2, None), (2, None)], "doc_id long, text string")
    for label, score in ((None, 0.0), (0, 0.0), (1, 1.0)):
        model = learn_toxicity(docs, spark.createDataFrame([(1, label)], "doc_id long, toxic int"))
        assert [r[0] for r in docs.select(toxicity(F.col("text"), model)).collect()] == [score] * 3
    assert docs.where("doc_id > 5").select(toxicity(F.col("text"), model)).collect() == []
