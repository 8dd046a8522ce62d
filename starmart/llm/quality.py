"""Document quality from rules that vote, weighed by how reliable they turn out to be.

Each rule looks at one measure of a text and votes that the text is good, votes that it is
bad, or abstains. Expectation-maximisation over the vote patterns of all documents estimates
how often each rule votes what on good and on bad text, without labels. A document's score is
the posterior probability of being good given all its votes, so one weak rule cannot reject a
text that reliable rules support.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import staged, text_bytes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
MIN_POSTERIOR = 0.5
EM_ROUNDS = 200
# Documents' worth of belief that a rule votes on either class as its design says.
PRIOR_VOTES = 2.0
TEXTS_PER_STEP = 256

SYMBOLS = b"#*$%&|<>"
# The most frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is that for it with as was on be at by this "
    "le la les de des du et un une que en dans pour est "
    "der die das und den von zu mit nicht ein eine ist im auf "
    "el los las y del por con se su para no una al".encode().split())


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good`` and bad from ``bad`` on (the other way round when ``good`` is
    the larger one); in between, or below ``min_words`` words, it abstains."""

    measure: str
    good: float
    bad: float
    min_words: int = 1


RULES = (
    Rule("symbols_per_word", good=0.02, bad=0.1),
    Rule("marks_per_word", good=0.25, bad=0.6),
    Rule("capital_share", good=0.1, bad=0.4),
    Rule("repeated_share", good=0.02, bad=0.2),
    Rule("duplicate_line_share", good=0.05, bad=0.3),
    Rule("function_word_share", good=0.12, bad=0.04, min_words=20),
    Rule("distinct_word_share", good=0.3, bad=0.12, min_words=50),
    Rule("mean_word_chars", good=9.0, bad=14.0),
)

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURED = pa.struct([*((c, pa.int64()) for c in _COUNTS), ("votes", pa.list_(pa.int8()))])
_MEASURED_TYPE = ", ".join(f"{c} long" for c in _COUNTS) + ", votes array<tinyint>"
_SPACE = b" \t\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_MARKS = b".,;:!?"


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers that are equal exactly where both inputs are."""
    return np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)[1]


def repeated_words(numbers: np.ndarray, window: int = REPEAT_WORDS) -> int:
    """Words inside windows that occur more than once; ``numbers`` stand for the words."""
    runs = len(numbers) - window + 1
    if runs < 2:
        return 0
    codes = numbers[:runs]
    for i in range(1, window):
        codes = _pairs(codes, numbers[i:i + runs])
    again = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def measure(text: bytes) -> tuple[dict[str, int], dict[str, float]]:
    """The counts of a text and the measures that the rules judge."""
    words = text.split()
    n = len(words)
    numbers: dict[bytes, int] = {}
    order = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    counts = {
        "n_words": n,
        "word_chars": len(text.translate(None, _SPACE).decode("utf-8", "replace")),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(order) if len(numbers) < n else 0,
    }
    per_word = 1 / max(n, 1)
    lower = text.lower().translate(None, _MARKS).split()
    return counts, {
        "symbols_per_word": counts["n_symbols"] * per_word,
        "marks_per_word": (len(text) - len(text.translate(None, _MARKS))) * per_word,
        "capital_share": (len(text) - len(text.translate(None, _UPPER)))
        / max(counts["word_chars"], 1),
        "repeated_share": counts["n_repeat_words"] * per_word,
        "duplicate_line_share": counts["n_dup_lines"] / max(len(lines), 1),
        "function_word_share": sum(map(FUNCTION_WORDS.__contains__, lower)) * per_word,
        "distinct_word_share": len(numbers) * per_word,
        "mean_word_chars": counts["word_chars"] * per_word,
    }


def vote(rule: Rule, value: float, n_words: int) -> int:
    """1 for good, -1 for bad, 0 to abstain."""
    if n_words < rule.min_words:
        return 0
    sign = 1 if rule.good <= rule.bad else -1
    return 1 if sign * value <= sign * rule.good else -1 if sign * value >= sign * rule.bad else 0


def measured(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Column of a text's counts and its ``votes``, one for each rule in order.

    Null and empty texts have no words, and every rule abstains on them.
    """
    @F.arrow_udf(_MEASURED_TYPE)
    def judged(texts: pa.Array) -> pa.Array:
        out = []
        for k in range(0, len(texts), TEXTS_PER_STEP):
            for body in texts.slice(k, TEXTS_PER_STEP).to_pylist():
                counts, values = measure(body)
                out.append((*counts.values(),
                            [vote(r, values[r.measure], counts["n_words"]) for r in rules]))
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in out], f.type) for i, f in enumerate(_MEASURED)],
            fields=list(_MEASURED))

    return judged(text_bytes(text))


@dataclass(frozen=True)
class VoteModel:
    """``prior``: log odds of good text. ``weights``: for each rule, what a bad and a good vote
    add to them; an abstention adds nothing."""

    prior: float
    weights: tuple[tuple[float, float], ...]

    def posterior(self, votes: Column) -> Column:
        """Probability that a text with these votes is good."""
        odds = F.lit(self.prior)
        for i, (bad, good) in enumerate(self.weights):
            odds = odds + F.when(votes[i] < 0, bad).when(votes[i] > 0, good).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = EM_ROUNDS) -> VoteModel:
    """Expectation-maximisation over distinct vote patterns (patterns x rules) and how many
    documents show each. It starts from the belief that any bad vote means bad text."""
    good = np.where((votes < 0).any(1), 0.1, 0.95)
    shown = np.stack([votes == v for v in (-1, 1)], 2).astype(float)
    # What the rules are designed to do: bad votes on bad text, good votes on good text.
    design = PRIOR_VOTES * np.array([[0.5, 0.5], [0.01, 0.99]])
    for _ in range(rounds):
        chance = []
        for share, prior in ((1 - good, design[0]), (good, design[1])):
            seen = np.einsum("p,prv->rv", share * counts, shown) + prior
            chance.append(np.log(seen / seen.sum(1, keepdims=True)))
        weights = chance[1] - chance[0]
        n_good = (good * counts).sum() + 1
        prior = math.log(n_good / (counts.sum() + 2 - n_good))
        new = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", shown, weights), -500, 500)))
        done, good = np.abs(new - good).max(initial=0) < 1e-9, new
        if done:
            break
    return VoteModel(prior, tuple(map(tuple, weights.tolist())))


def fit(votes: DataFrame, column: str = "votes", rules: tuple[Rule, ...] = RULES) -> VoteModel:
    """Fit on all rows of ``votes``. What reaches the driver is one row for each vote pattern,
    at most ``3 ** len(rules)``, however many documents there are."""
    rows = votes.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n")).collect()
    rows.sort(key=lambda r: r.v)
    return fit_votes(np.array([r.v for r in rows], np.int8).reshape(-1, len(rules)),
                     np.array([r.n for r in rows], float))


def base_failed(m: Column | None = None) -> Column:
    """Too few words, or too many of them in repeated runs."""
    n = F.col("n_words") if m is None else m["n_words"]
    repeated = F.col("n_repeat_words") if m is None else m["n_repeat_words"]
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def good_documents(docs: DataFrame, text: str = "text",
                   min_posterior: float = MIN_POSTERIOR) -> DataFrame:
    """The documents that pass the base rules and are probably good, with all their columns.
    The model is fitted on ``docs`` itself; the texts are read twice."""
    model = fit(staged(docs.select(measured(text)["votes"].alias("votes")), "votes"))
    m = measured(text)
    return docs.filter(~base_failed(m) & (model.posterior(m["votes"]) >= min_posterior))
