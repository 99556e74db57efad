"""Toxicity scores from a learned lexicon that is matched in spite of misspellings.

Terms are the words and word beginnings that labelled toxic texts have significantly more
often, or in more forms, than clean ones. They form a trie; a Levenshtein automaton for one edit runs over
the trie, its states built as words need them, so most words are dismissed after a few
letters. Exact and misspelled finds of a term carry evidence of their own, and a find
counts less where the words around it quote or report it. A logistic curve turns a
text's evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from audience.llm.words import ngram_hashes, word_hashes
from audience.session import checkpoint_folder

#: The most labelled texts that the lexicon and the curve are learned from.
SAMPLE_TEXTS = 20_000
STEM_LENGTHS = range(4, 9)
LEAST_TEXTS = 4
BROADCAST_FORMS = 500_000
#: Terms at least this long also match with one edit.
LEAST_MISSPELLED = 5
TOXIC_FROM = 0.3
#: Evidence left to a find in quotation marks or after a reporting word.
QUOTED = 0.2
CONTEXT_WORDS = 4

WORD = re.compile(r"\w+")
_QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}
_MARKS = frozenset("".join(_QUOTES) + "".join(_QUOTES.values()))
_WORD_OR_MARK = re.compile(rf"\w+|[{''.join(sorted(_MARKS))}]")
_REPORTING = frozenset("said says wrote writes called calls quote quoted quotes word term slur insult dit écrit mot sagte schrieb wort dijo escribió palabra".split())

#: Different words of a text that begin with a term are counted up to this number.
MOST_WORDS = 3

#: A find: term, edits (0 or 1) and number of different words.
Find = tuple[str, int, int]
#: term: (whether it is a word's beginning, evidence by edits and number of words)
Lexicon = dict[str, tuple[bool, dict[tuple[int, int], float]]]


class TermAutomaton:
    """Finds the terms of a trie within one edit of a word or of its beginning."""

    def __init__(self, lexicon: Lexicon):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[tuple[str, bool]]] = [[]]
        for term, (stem, *_) in lexicon.items():
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                node = self.children[node][letter]
            self.ends[node].append((term, stem))
        self.numbers: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.begun: list[dict[str, int]] = []  # beginnings found on reaching a state
        self.whole: list[dict[str, int]] = []  # words found on ending in it
        self.dead = self._state(frozenset())
        self.start = self._state(frozenset([(0, 0)]))

    def _state(self, places: frozenset) -> int:
        # a letter of the term may be missing from the word
        places = places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        places = frozenset(p for p in places if not (p[1] and (p[0], 0) in places))
        if places not in self.numbers:
            self.numbers[places] = len(self.members)
            self.members.append(places)
            self.steps.append({})
            found: tuple[dict, dict] = ({}, {})
            for node, edits in places:
                for term, stem in self.ends[node]:
                    if not edits or len(term) >= LEAST_MISSPELLED:
                        found[stem][term] = min(edits, found[stem].get(term, 1))
            self.whole.append(found[0])
            self.begun.append(found[1])
        return self.numbers[places]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values())
        self.steps[state][letter] = after = self._state(frozenset(reached))
        return after

    def find(self, word: str) -> dict[str, int]:
        """The terms that match ``word``, each with its number of edits, 0 or 1."""
        state, found = self.start, {}
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state == self.dead:
                return found
            for term, edits in self.begun[state].items():
                found[term] = min(edits, found.get(term, 1))
        for term, edits in self.whole[state].items():
            found[term] = min(edits, found.get(term, 1))
        return found


def _uses(line: str, wanted: dict) -> Iterator[tuple[str, bool]]:
    """Each use of a ``wanted`` word in a line, and whether the line quotes it there.

    A word is quoted inside quotation marks, or where a reporting word is among the few
    before it. One walk keeps the last place of each mark, so long lines cost no more.
    """
    final = {mark: line.rfind(mark) for mark in _MARKS}
    last, inside = dict.fromkeys(_MARKS, -1), False
    before: deque[str] = deque(maxlen=CONTEXT_WORDS)
    for found in _WORD_OR_MARK.finditer(line):
        item, at = found[0], found.start()
        if item in last:
            last[item] = at
            inside ^= item == '"'
            continue
        if item in wanted:
            marked = any((inside if a == b else last[a] > last[b]) and final[b] > at for a, b in _QUOTES.items())
            yield item, marked or not _REPORTING.isdisjoint(before)
        before.append(item)


def find_terms(text: str | None, automaton: TermAutomaton) -> dict[Find, float]:
    """Terms found in the whole text, with 1, or less if only ever quoted."""
    low = (text or "").lower()
    matches = {word: terms for word in set(WORD.findall(low)) if (terms := automaton.find(word))}
    if not matches:
        return {}
    open_words: set[str] = set()
    for line in low.split("\n"):
        open_words.update(word for word, quoted in _uses(line, matches) if not quoted)
    uses: dict[tuple[str, int], list[float]] = {}
    for word, terms in matches.items():
        for term in terms.items():
            uses.setdefault(term, []).append(1 if word in open_words else QUOTED)
    return {(term, edits, min(len(found), MOST_WORDS)): max(found) for (term, edits), found in uses.items()}


def evidence(found: dict[Find, float], lexicon: Lexicon) -> float:
    """The sum over the terms found, each by its strongest find."""
    best: dict[str, float] = {}
    for (term, *kind), use in found.items():
        best[term] = max(best.get(term, 0), lexicon[term][1].get(tuple(kind), 0) * use)
    return sum(best.values())


def is_held_out(key: Column) -> Column:
    """The fixed quarter of all keys whose labels are never learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def _lift(toxic: float, clean: float, all_toxic: int, all_clean: int) -> float:
    return math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))


def _without_copies(sample: DataFrame) -> DataFrame:
    """One text of each group that shares a least n-gram hash, twice over.

    Copies would make any word that they share look like many independent finds.
    """

    def sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            grams = [ngram_hashes(word_hashes(t), 5) for t in frame["text"]]
            least = [(int(g.min().view(np.int64)), int((~g).min().view(np.int64))) if len(g) else (0, 0) for g in grams]
            yield frame.assign(low=[a for a, _ in least], high=[b for _, b in least])

    rows = sample.mapInPandas(sketched, "id long, text string, toxic boolean, low long, high long")
    for sketch in ("low", "high"):
        rows = rows.groupBy(sketch).agg(F.min(F.struct("id", "text", "toxic", *({"low", "high"} - {sketch}))).alias("first")).select(sketch, "first.*")
    return rows.select("id", "text", "toxic")


def _form_counts(texts: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """``(form, words, n)``: how many texts have that many words of a form, or more.

    A form is a word of any length or the beginning of words.
    """
    forms = [F.struct(F.col("word").alias("term"), F.lit(False).alias("stem"))] + [
        F.when(F.length("word") >= n, F.struct(F.left("word", F.lit(n)).alias("term"), F.lit(True).alias("stem"))) for n in STEM_LENGTHS
    ]
    found = (
        texts.select("id", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))).alias("word"))
        .where("word != ''")
        .select("id", F.explode(F.array(*forms)).alias("form")).where("form is not null")
    )
    if only is not None:
        found = found.join(only, "form", "left_semi")
    return (
        found.groupBy("id", "form").agg(F.least(F.count("*"), F.lit(MOST_WORDS)).cast("int").alias("most"))
        .select("form", F.explode(F.sequence(F.lit(1), F.col("most"))).alias("words"))
        .groupBy("form", "words").agg(F.count("*").alias("n"))
    )


def _terms(sample: DataFrame, totals: tuple[int, int]) -> Lexicon:
    """Words and beginnings whose surplus in toxic texts is significant among all tested.

    They come from the labelled sample, which bounds their number.
    """
    # forms that are rare in toxic texts can't be terms; they go before clean texts are counted
    toxic = _form_counts(sample.where("toxic")).withColumnRenamed("n", "t").where(f"t >= {LEAST_TEXTS}").persist()
    forms = toxic.select("form").distinct()
    if forms.count() <= BROADCAST_FORMS:
        forms = F.broadcast(forms)
    clean = _form_counts(sample.where("not toxic"), forms).withColumnRenamed("n", "c")
    counted = (
        toxic.join(clean, ["form", "words"], "left")
        .select("form.*", "words", "t", F.coalesce("c", F.lit(0)).alias("c")).persist()
    )
    tested = counted.count()
    all_toxic, all_clean = totals
    share = all_toxic / (all_toxic + all_clean)
    n = F.col("t") + F.col("c")
    clean_part = F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (n * (1 - share)))).otherwise(0)
    surplus = 2 * (F.col("t") * F.log(F.col("t") / (n * share)) + clean_part)
    best = (
        counted.withColumn("surplus", surplus).where((F.col("t") > 3 * n * share) & (F.col("surplus") > 2 * math.log(max(tested, 2)) + 4))
        .orderBy(F.desc("surplus"), F.desc(F.length("term")), F.desc("stem"), "term", "words").collect()
    )
    counted.unpersist()
    toxic.unpersist()
    chosen: Lexicon = {}
    beginnings: set[str] = set()  # of the chosen terms
    for row in best:
        term = row["term"]
        # words shorter than any stem only match themselves, so longer terms don't repeat them
        parts = {term[:n] for n in range(min(STEM_LENGTHS), len(term) + 1)}
        if term not in chosen and term not in beginnings and parts.isdisjoint(chosen):
            chosen[term] = (row["stem"], {})
            beginnings |= parts
    return chosen


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, lightly penalised, by Newton's method."""
    design, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 0.01 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
        weights -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(max(weights[1], 0))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> tuple[Lexicon, tuple[float, float]]:
    """The lexicon and the logistic curve, learned from labelled rows that are not held out.

    At most ``SAMPLE_TEXTS`` labelled rows are used, picked by a hash of their key, and
    only one of each group of copies.
    """
    checkpoint_folder(docs.sparkSession)
    picked = (
        labels.select(F.col(key).alias("id"), (F.col(label) == 1).alias("toxic"))
        .where(F.col("id").isNotNull() & F.col("toxic").isNotNull() & ~is_held_out(F.col("id")))
        .orderBy(F.xxhash64("id"), "id", "toxic").limit(SAMPLE_TEXTS)
    )
    sample = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")
    sample = _without_copies(sample).checkpoint()
    totals = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return {}, (-30.0 if not totals[0] else 30.0, 0.0)
    lexicon = _terms(sample, (totals[0], totals[1]))

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(lexicon)
        for frame in frames:
            found = [find_terms(t, automaton) for t in frame["text"]]
            yield pd.DataFrame({
                "toxic": frame["toxic"], "terms": [[t for t, *_ in f] for f in found], "edits": [[e for _, e, _ in f] for f in found],
                "words": [[n for *_, n in f] for f in found], "uses": [list(f.values()) for f in found],
            })

    rows = sample.select("toxic", "text").mapInPandas(searched, "toxic boolean, terms array<string>, edits array<int>, words array<int>, uses array<double>").collect()
    finds = [dict(zip(zip(r["terms"], r["edits"], r["words"]), r["uses"])) for r in rows]
    counts: dict[Find, list[int]] = {}
    for row, found in zip(rows, finds):
        for term in found:
            counts.setdefault(term, [0, 0])[not row["toxic"]] += 1
    for term, (_, weights) in lexicon.items():
        for words in range(1, MOST_WORDS + 1):
            lower = weights.get((0, words - 1), 0.0)
            weights[0, words] = max(lower, _lift(*counts.get((term, 0, words), (0, 0)), *totals))
            near = counts.get((term, 1, words))
            # a misspelling that no labelled text has is half as telling as the term itself
            weights[1, words] = weights[0, words] / 2 if near is None else min(weights[0, words], max(0.0, _lift(*near, *totals)))
    x = np.array([evidence(found, lexicon) for found in finds])
    return lexicon, _curve(x, np.array([r["toxic"] for r in rows], dtype=np.float64))


def toxicity_score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Column:
    """The score of each row's ``text`` as a column, learned from ``docs`` and ``labels``."""
    lexicon, (base, slope) = learn_toxicity(docs, labels, key, text, label)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = TermAutomaton(lexicon)
        for batch in batches:
            sums = np.array([evidence(find_terms(t, automaton), lexicon) for t in batch], dtype=np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(base + slope * sums, -30, 30))))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``(key, held_out, score, predicted)`` per row of ``docs``.

    ``score`` is the probability that the text is toxic, from its words alone;
    ``predicted`` is 1 from a score of 0.3 on. Null and empty texts have no terms and get
    the score of such texts. Labels other than 1 count as clean and null ones not at
    all. Without labels of both kinds there is nothing to learn, and every score is near
    0, or near 1 if all labels are toxic. Repeated and null keys are ordinary rows.
    """
    return docs.select(key, is_held_out(F.col(key)).alias("held_out"), toxicity_score(docs, labels, key, text, label).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def remove_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """The rows of ``docs`` whose text isn't predicted to be toxic."""
    return docs.where(toxicity_score(docs, labels, key, text, label) < TOXIC_FROM)
