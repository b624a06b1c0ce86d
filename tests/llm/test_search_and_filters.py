"""Vector search, URL filter, language ID, n-gram model and mixing over small made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from turbofleet.llm import language_id, mixing, ngram_lm, url_filter, vector_search


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(-50, 50, (300, 8)).astype(float)
    values[100:200] = values[100]  # many ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    rows += [(900, None, "x"), (901, [1.0, None] + [0.0] * 6, "x"), (902, [math.inf] + [0.0] * 7, "x"), (903, [math.nan] * 8, "x"), (904, [], "x"), (950, [1.0, 2.0], "x"), (None, [99.0] * 8, "x")]
    table = spark.createDataFrame(rows, "id long, v array<double>, vector string")
    found = vector_search.nearest_vectors(table, table.where("id % 50 = 0"), 5, "id", "v").collect()
    assert {r.query_id for r in found} == set(range(0, 300, 50))
    for query in range(0, 300, 50):
        scores = values @ values[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [(r.rank, r.id, r.score) for r in own] == [(k, i, scores[i]) for k, i in enumerate(best, 1)]
    assert vector_search.nearest_vectors(table.where("id < 0"), table.where("id < 0"), 5, "id", "v").collect() == []


def test_nearest_vectors_with_text_ids(spark):
    rows = [("b", [1.0, 2.0]), ("a", [1.0, 2.0]), ("é", [3.0, 0.0]), ("q", [0.0, 1.0])]
    table = spark.createDataFrame(rows, "id string, v array<double>")
    found = vector_search.nearest_vectors(table, table.where("id = 'q'"), 2, "id", "v").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [("q", 1, "a", 2.0), ("q", 2, "b", 2.0)]


def test_rules_for_parts_of_a_domain_leave_the_rest(spark):
    rules = [url_filter.Rule("block", "net", "/es/"), url_filter.Rule("block", "net", "/fr/")]
    urls = [f"http://site{i}.net/{lang}/{i}" for i in range(60) for lang in ("es", "fr", "en")]
    urls += [f"http://bad.org/ads/{i}" for i in range(5)] + [f"http://site{i}.net/fr/ads/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    blocked = {url for i, url in enumerate(urls) if verdicts[i] == "block"}
    # What mostly stands on blocked pages leads to blocking elsewhere too.
    assert blocked == {url for url in urls if "/es/" in url or "/fr/" in url or "/ads/" in url}


def test_url_rules_and_mining(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("block", "net", "/fr/")]
    urls = [None, "no scheme", "http://", "HTTP://A.Example.COM/en/1?x://y/", "http://example.com", "http://notexample.com/en/1", "http://x.net/fr/#z", "http://x.net?/fr/"]
    urls += [f"http://site{i}.net/fr/shop/{i}" for i in range(40)] + [f"http://site{i}.com/blog/{i}" for i in range(40)]
    urls += ["http://other.org/fr/1", "http://other.org/blog/1"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, tokens int")
    rows = [tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert rows[:8] == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("example.com", "", None, rows[4][3]),
        ("notexample.com", "/en/1", "com/", "allow"),
        ("x.net", "/fr/", "net/fr/", "block"),
        ("x.net", "", None, rows[7][3]),
    ]
    assert [r[3] for r in rows[-2:]] == ["block", "allow"]
    assert url_filter.judge_urls(pages.where("page_id < 0"), rules).collect() == []


def test_a_long_url_that_is_often_repeated_is_mined(spark):
    deep = "http://a.net/fr/" + "/".join(f"part{i}" for i in range(40))
    urls = [deep] * 50 + ["http://b.com/blog"] * 50 + ["http://c.org/part7", "http://c.org/blog"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "net", "/fr/")]
    found = url_filter.judge_urls(pages, rules)
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == {*range(50), 100}
    labelled = spark.createDataFrame([(["/a", "/b", "/c"], "block"), (["/a", "/b"], "allow"), (["/d"], "allow")], "tokens array<string>, verdict string")
    assert url_filter.joined_tokens(labelled, 1) == {"/a": {"/a", "/b"}, "/c": {"/c"}, "/d": {"/d"}}


def test_languages(spark):
    # Made-up languages: words from different syllables.
    rng = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi", "ré"], "bb": ["sch", "ung", "erl", "öst"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    docs = [(i, text(lang, rng.randint(5, 200)), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    odd = [(1000, None, "aa"), (1001, "12 !!", None), (1002, "", "bb"), (1003, text("aa", 30000), None)]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string")
    learned = language_id.learn_dictionaries(table.where("doc_id < 200 or doc_id > 999"))
    found = {r.doc_id: r.found for r in table.select("doc_id", language_id.identify(table.text, learned).alias("found")).collect()}
    held_out = [(i, lang) for i, _, lang in docs if i >= 200]
    assert sum(found[i].lang == lang for i, lang in held_out) >= 0.95 * len(held_out)
    assert [tuple(found[i]) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3 and found[1003].lang == "aa"
    kept = {r.doc_id for r in language_id.keep_identified(table).collect()}
    assert not kept & {1000, 1001, 1002} and len(kept) >= 0.98 * len(docs)
    assert language_id.learn_dictionaries(table.where("lang is null")) == {}
    assert language_id.keep_identified(table.where("doc_id < 0")).collect() == []


def test_few_documents_fill_a_dictionary(spark):
    # Made-up texts: 5 short ones and 15 of 50 KB.
    docs = [(i, " ".join(random.Random(i).choices(["ka", "to", "mi"], k=100 if i < 5 else 17_000)), "aa") for i in range(20)]
    table = spark.createDataFrame([*docs, (20, "one text", "bb"), (21, "12", "cc")], "doc_id long, text string, lang string")
    learned = language_id.learn_dictionaries(table)
    assert len(learned["aa"]) == 256 * 1024 and learned["bb"] == b"one text" and "cc" not in learned
    assert all(text[:200].encode() in learned["aa"] for _, text, _ in docs[:5])


def test_a_very_long_text_keeps_its_language(spark):
    # Made-up languages: words from different syllables.
    rng = random.Random(5)
    words = {lang: ["".join(rng.choices(parts, k=3)) for _ in range(500)] for lang, parts in {"aa": ["ka", "to", "mi", "re", "lu"], "bb": ["sch", "ung", "erl", "ost", "ach"]}.items()}
    docs = [(i, " ".join(rng.choices(words[lang], k=300)), lang) for i, lang in enumerate(["aa", "bb"] * 50)]
    long = " ".join(rng.choices(words["aa"], k=1_900_000))
    assert len(long) > 12_000_000
    table = spark.createDataFrame([*docs, (1000, long, None)], "doc_id long, text string, lang string")
    assert 1000 in {r.doc_id for r in language_id.keep_identified(table).select("doc_id").collect()}


@pytest.mark.parametrize("shard_words", [2_000_000, 300])
def test_model_sums_to_one_and_matches_plain_counting(spark, scratch, monkeypatch, shard_words):
    monkeypatch.setattr(ngram_lm, "SHARD_WORDS", shard_words)
    rng = random.Random(6)
    texts = [" ".join(rng.choices("a b c d e f g h".split(), weights=range(1, 9), k=rng.randint(0, 30))) for _ in range(200)] + [None, "once"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngram_lm.train(docs, f"{scratch}/model-{shard_words}")
    assert (len(model.crowded) > 0) == (shard_words == 300), "the smaller shards leave some words too frequent for one"
    lines = [["<s>", *(t or "").split(), "</s>"] for t in texts]
    tokens = Counter(w for line in lines for w in line[1:])
    assert (model.tokens, model.distinct) == (sum(tokens.values()), len(tokens))
    # One word after another, and then the end: the probabilities of all that may follow "a" add up to 1.
    probes = [(i, f"a {w}") for i, w in enumerate([*tokens - Counter(["</s>"] * tokens["</s>"]), "unseen"])] + [(99, "a")]
    scored = {r.id: r.score for r in ngram_lm.score(spark.createDataFrame(probes, "id long, text string"), model, "id").collect()}
    pairs = Counter(p for line in lines for p in zip(line, line[1:], strict=False))
    first, before = Counter(v for v, _ in pairs.elements()), Counter(w for _, w in pairs)
    kinds = {v: [sum(x == v and (n == k if k < 3 else n > 2) for (x, _), n in pairs.items()) for k in (1, 2, 3)] for v in [*tokens, "<s>"]}

    def plain(v, w):
        single = (max(before[w] - (0, *model.word_discounts)[min(before[w], 3)], 0)) / len(pairs) + model.backoff / (len(tokens) + 1)
        if not first[v]:
            return single
        together = pairs[v, w]
        spared = sum(d * n for d, n in zip(model.pair_discounts, kinds[v], strict=True))
        return max(together - (0, *model.pair_discounts)[min(together, 3)], 0) / first[v] + spared / first[v] * single

    for i, text in probes:
        line = ["<s>", *text.split(), "</s>"]
        assert scored[i] == pytest.approx(sum(math.log10(plain(v, w)) for v, w in zip(line, line[1:], strict=False)))
    assert sum(plain("a", w) for w in [*tokens, "unseen"]) == pytest.approx(1)


def test_model_of_nothing(spark, scratch):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = ngram_lm.train(docs.where("doc_id < 0"), f"{scratch}/empty-model")
    (row,) = ngram_lm.score(docs, model).collect()
    assert (model.tokens, row.n_tokens, row.n_known) == (0, 3, 0) and math.isfinite(row.score)


def test_mixing(spark):
    docs = [(i, " w" * (1 + i % 40), ("a", "b", "c", None)[0 if i % 3 else i % 4], i) for i in range(4000)] + [(5000, None, "empty", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, _copies int")
    plan = {r.doc_id: r for r in mixing.plan_copies(table).collect()}
    assert len(plan) == len(docs)
    sizes, targets, taken = Counter(), {}, Counter()
    for i, text, source, _ in docs:
        row = plan[i]
        assert row["size"] == len((text or "").split()) and row["copies"] <= 3
        sizes[source] += row["size"]
        taken[source] += row["size"] * row["copies"]
        targets[source] = row["target"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    # Weights follow the sources' order (a, b, c, empty, null): those below their limit share one level.
    levels = {targets[s] / w for s, w in zip(("a", "b", "c", "empty", None), (1, 2, 3, 1, 2), strict=True) if targets[s] < 3 * sizes[s] - 1e-6}
    assert max(levels) == pytest.approx(min(levels))
    assert all(abs(taken[s] - targets[s]) <= 0.15 * targets[s] for s in sizes)
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: r["copies"] for i, r in plan.items() if r["copies"]})
    assert mixing.mix(table.where("doc_id < 0")).collect() == []
