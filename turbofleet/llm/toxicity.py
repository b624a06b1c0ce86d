"""Toxicity of texts by the toxic terms in them, misspelled ones included.

The lexicon is learned: words that labelled toxic texts hold far more often than
the others.  It is stored as a trie, and the Levenshtein automaton of each term
runs along it, so that one pass over a word tells whether any term lies within
its edit limit.  The states of this product are made when a word first needs
them.  A word that clean texts use is no misspelling of a term.

A hit counts by its context window.  Hits between quotation marks are summed
apart from the others, and the window with the most open abuse counts by itself.
A logistic regression over these sums, fitted on the same labelled texts, turns
them into a score.  Each of these texts is judged by a lexicon that leaves out
its own words, so the regression sees sums like those of unknown texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from turbofleet.llm.spread import kept

TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»]")
MARKS = frozenset("\"“”„«»")
NOT_A_LETTER = re.compile(r"[\W\d_]")
#: Words before and after a hit that belong to its context.
CONTEXT = 8
#: Least log-likelihood gain of a lexicon term.
MIN_EVIDENCE = 8.0
#: Characters of a text that are split into words at a time, and words and states that a task remembers.
BLOCK_CHARS, REMEMBERED = 1 << 18, 200_000


def edit_limit(term: str) -> int:
    """Edits by which a misspelled word may differ from a term after its first letter; short terms must match."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """The terms within their edit limits of a word, by an automaton over the trie of all terms."""

    def __init__(self, terms: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        self.limit = [0]
        for term in terms:
            node, limit = 0, edit_limit(term)
            self.limit[0] = max(self.limit[0], limit)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.limit.append(0)
                node = self.children[node][letter]
                self.limit[node] = max(self.limit[node], limit)
            self.term[node] = term
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[dict[int, int]] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._number({0: 0})
        # The first letter must be right, so most words end here.
        self.steps[self.start] = {letter: self._number({child: 0}) for letter, child in self.children[0].items()}

    def _number(self, reached: dict[int, int]) -> int:
        """The number of a state: the trie nodes reached, each with its fewest edits; -1 if there are none."""
        todo = [node for node in reached if node]
        while todo:  # letters that the word lacks
            node = todo.pop()
            edits = reached[node] + 1
            for child in self.children[node].values():
                if edits <= self.limit[child] and edits < reached.get(child, 99):
                    reached[child] = edits
                    todo.append(child)
        if not reached:
            return -1
        key = tuple(sorted(reached.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(reached)
            self.steps.append({})
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state].items():
            if edits < self.limit[node]:  # a letter too many
                reached[node] = min(edits + 1, reached.get(node, 99))
            for known, child in self.children[node].items():
                cost = edits + (known != letter)
                if cost <= self.limit[child]:
                    reached[child] = min(cost, reached.get(child, 99))
        self.steps[state][letter] = self._number(reached)
        return self.steps[state][letter]

    def near(self, word: str) -> list[str]:
        """The terms with the fewest edits, if any is within its limit."""
        if len(self.states) > REMEMBERED:
            self.forget()
        steps = self.steps
        state = steps[self.start].get(word[:1], -1)
        if state < 0:
            return []
        for letter in word[1:]:
            following = steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return []
        found = [(edits, self.term[node]) for node, edits in self.states[state].items() if node in self.term and edits <= edit_limit(self.term[node])]
        return [term for edits, term in found if edits == min(found)[0]]


@dataclass(frozen=True)
class ToxicityModel:
    """``words``: texts with each word (toxic, clean); ``texts``: labelled texts (toxic, clean)."""

    words: dict[str, tuple[int, int]]
    texts: tuple[int, int]
    weights: tuple[float, ...] = ()
    intercept: float = 0.0


def evidence(toxic: int, clean: int, texts: tuple[int, int]) -> float:
    """Log-odds of a word that toxic texts clearly prefer, else 0."""
    share = (toxic + clean) / max(sum(texts), 1)
    if toxic <= share * texts[0]:
        return 0.0
    gain = toxic * math.log(toxic / (share * texts[0])) + (clean * math.log(clean / (share * texts[1])) if clean else 0.0)
    return math.log((toxic + 0.25) / (texts[0] + 0.5) * (texts[1] + 0.5) / (clean + 0.25)) if gain > MIN_EVIDENCE else 0.0


class _Hits(dict):
    """The evidence of each word, and whether it is a misspelling; None for most words.

    ``own`` is what a labelled text adds to the counts of its own words.
    """

    def __init__(self, model: ToxicityModel, fuzzy: FuzzyLexicon, own: tuple[int, int] = (0, 0)) -> None:
        super().__init__()
        self.model, self.fuzzy, self.own = model, fuzzy, own
        self.texts = (model.texts[0] - own[0], model.texts[1] - own[1])

    def _known(self, word: str) -> tuple[int, int]:
        toxic, clean = self.model.words.get(word, (0, 0))
        return max(toxic - self.own[0], 0), max(clean - self.own[1], 0)

    def __missing__(self, word: str) -> tuple[float, bool] | None:
        if len(self) > REMEMBERED:
            self.clear()
        if word not in self.model.words and word[0] not in self.fuzzy.children[0]:
            self[word] = None
            return None
        toxic, clean = self._known(word)
        found = evidence(toxic, clean, self.texts) if toxic else 0.0
        misspelled = not found and not clean and word not in MARKS
        if misspelled:
            found = max((evidence(*self._known(term), self.texts) for term in self.fuzzy.near(word)), default=0.0)
        self[word] = (found, misspelled) if found > 0 else None
        return self[word]


def _tokens(text: str) -> Iterator[list[str]]:
    """The words and quotation marks of a text, a block at a time."""
    at = 0
    while at < len(text):
        end = NOT_A_LETTER.search(text, min(at + BLOCK_CHARS, len(text)))
        stop = end.start() if end else len(text)
        yield TOKEN.findall(text[at:stop].lower())
        at = max(stop, at + 1)


def _sums(text: str | None, hits: _Hits) -> list[float]:
    """Evidence of the terms, of misspelled ones, of quoted ones, of the worst window, and of all open terms for the text's length.

    All are 0 for a text without hits.
    """
    found, marks, words = [], [], 0
    for tokens in _tokens(text or ""):
        for i, (token, hit) in enumerate(zip(tokens, map(hits.__getitem__, tokens), strict=True), words):
            if hit is not None:
                found.append((i, token, *hit))
            elif token in MARKS:
                marks.append(i)
        words += len(tokens)
    open_terms: dict[str, tuple[float, bool]] = {}
    quoted: dict[str, float] = {}
    window: list[tuple[int, float]] = []
    worst = total = 0.0
    passed = 0
    for i, token, weight, misspelled in found:
        while passed < len(marks) and marks[passed] < i:
            passed += 1
        before = sum(1 for m in marks[max(passed - CONTEXT, 0) : passed] if m >= i - CONTEXT)
        if before % 2 and passed < len(marks) and marks[passed] <= i + CONTEXT:
            quoted[token] = weight
            continue
        open_terms[token] = weight, misspelled
        window.append((i, weight))
        total += weight
        while window[0][0] < i - CONTEXT:
            total -= window.pop(0)[1]
        worst = max(worst, total)
    misspelled_terms = sum(w for w, m in open_terms.values() if m)
    exact_terms = sum(w for w, m in open_terms.values() if not m)
    return [exact_terms, misspelled_terms, sum(quoted.values()), worst, (exact_terms + misspelled_terms) / math.log(words + 2)]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = 20_000, max_terms: int = 5_000
) -> ToxicityModel:
    """A model of the texts whose label is 1, against those whose label is 0.

    It is fitted on at most ``sample`` labelled texts of each kind, those with
    the smallest hashes of their ids; ``max_terms`` bounds the lexicon and the
    clean words beside its terms.  An id with both labels counts as toxic.
    Without texts of both kinds there is no lexicon, and every score is the share
    of toxic texts (0 without any).
    """
    kinds = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_toxic"))
    drawn = [kinds.where(F.col("_toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(sample) for kind in (0, 1)]
    chosen = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(drawn[0].unionByName(drawn[1])), "_id")
    labelled = kept(chosen.select("text", "_toxic"))
    clean, toxic = labelled.agg(F.count_if(F.col("_toxic") == 0), F.count_if(F.col("_toxic") == 1)).first()
    texts = (toxic, clean)
    if not toxic or not clean:
        return ToxicityModel({}, texts, (), math.inf if toxic else -math.inf)

    words = labelled.select("_toxic", F.explode(_distinct_words("text")).alias("word"))
    counts = kept(words.groupBy("word").agg(F.sum("_toxic").alias("toxic"), F.sum(1 - F.col("_toxic")).alias("clean")))
    terms = counts.where(F.col("toxic") / toxic > F.col("clean") / clean).withColumn("weight", _weight(texts)("toxic", "clean")).where("weight > 0")
    lexicon = {r.word: (r.toxic, r.clean) for r in terms.orderBy(F.desc(F.col("weight") * F.col("toxic")), "word").limit(max_terms).collect()}
    beside = counts.where("clean > 0").where(_is_near(list(lexicon))("word")).orderBy(F.desc("clean"), "word").limit(max_terms)
    model = ToxicityModel({**{r.word: (r.toxic, r.clean) for r in beside.collect()}, **lexicon}, texts)

    sums = labelled.select(F.col("_toxic").cast("double").alias("label"), array_to_vector(_labelled_sums(model)("text", "_toxic")).alias("features"))
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(kept(sums))
    return ToxicityModel(model.words, texts, tuple(fitted.coefficients.toArray().tolist()), fitted.intercept)


@F.arrow_udf(ArrayType(StringType()))
def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array([sorted({word for tokens in _tokens(text or "") for word in tokens} - MARKS) for text in texts.to_pylist()], pa.list_(pa.string()))


def _weight(texts: tuple[int, int]):
    @F.arrow_udf(DoubleType())
    def weight(toxic: pa.Array, clean: pa.Array) -> pa.Array:
        return pa.array([evidence(t, c, texts) for t, c in zip(toxic.to_pylist(), clean.to_pylist(), strict=True)], pa.float64())

    return weight


def _is_near(terms: list[str]):
    @F.arrow_udf("boolean")
    def near(words: pa.Array) -> pa.Array:
        fuzzy = FuzzyLexicon(terms)
        return pa.array([bool(fuzzy.near(word)) for word in words.to_pylist()], pa.bool_())

    return near


def _terms(model: ToxicityModel) -> list[str]:
    return [word for word, counts in model.words.items() if evidence(*counts, model.texts) > 0]


def _labelled_sums(model: ToxicityModel):
    """The sums of texts that the model was learned from, each without its own part in it."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def sums(texts: pa.Array, toxic: pa.Array) -> pa.Array:
        fuzzy = FuzzyLexicon(_terms(model))
        hits = {1: _Hits(model, fuzzy, (1, 0)), 0: _Hits(model, fuzzy, (0, 1))}
        return pa.array([_sums(text, hits[kind]) for text, kind in zip(texts.to_pylist(), toxic.to_pylist(), strict=True)], pa.list_(pa.float64()))

    return sums


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that the text is toxic; a null text counts as empty."""

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hits = _Hits(model, FuzzyLexicon(_terms(model)))

        def one(text: str | None) -> float:
            odds = model.intercept + sum(w * x for w, x in zip(model.weights, _sums(text, hits), strict=True)) if model.weights else model.intercept
            return 1 / (1 + math.exp(-odds)) if odds > -700 else 0.0

        for texts in batches:
            yield pa.array([one(text.as_py()) for text in texts], pa.float64())

    return score(text)
