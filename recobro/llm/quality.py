"""Classify text quality with a sparse ensemble of readable rules.

A small forest of shallow trees is grown on text statistics of labelled documents.
Every path of a tree is a rule, a conjunction of bounds such as ``symbols > 0.1 AND
words > 40``.  A logistic regression with lasso penalty gives most rules the weight 0;
those that remain are compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recobro.llm.text_arrays import LOWER, span_hashes, word_spans

#: What :func:`text_statistics` measures; all are 0 for a text without words.
STATISTICS = (
    "log_words",  # natural logarithm of 1 + the number of words
    "word_bytes",  # mean length of a word
    "letters",  # shares of all bytes: letters and bytes beyond ASCII,
    "upper_case",  # capital letters A-Z,
    "digits",  # digits,
    "symbols",  # ASCII punctuation but for full stop, comma and apostrophe,
    "full_stops",  # full stops and commas,
    "line_ends",  # line feeds
    "distinct_words",  # distinct words, whatever their case, per word
    "top_word",  # share of the most frequent word
    "symbol_words",  # share of words that end in a symbol
)
_PUNCTUATION = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,'" for b in range(256)])
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_BOUND = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def measure(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return (0.0,) * len(STATISTICS)
    counts, n = np.bincount(data, minlength=256), len(data)
    repeats = np.unique(span_hashes(LOWER[data], starts, ends), return_counts=True)[1]
    return (
        float(np.log1p(len(starts))),
        float((ends - starts).mean()),
        float(counts[_LETTERS].sum() / n),
        float(counts[65:91].sum() / n),
        float(counts[48:58].sum() / n),
        float(counts[_PUNCTUATION].sum() / n),
        float((counts[44] + counts[46]) / n),
        float(counts[10] / n),
        float(len(repeats) / len(starts)),
        float(repeats.max() / len(starts)),
        float(_PUNCTUATION[data[ends - 1]].mean()),
    )


def text_statistics(text: Column) -> Column:
    """A struct of ``STATISTICS``, measured over the whole text in Arrow batches."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(x) for x in texts], columns=STATISTICS, dtype="float64")

    return measured(text)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, ``<=`` or ``>``, bound), with its weight in the score."""

    bounds: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self, statistics: str) -> Column:
        tests = [
            F.col(f"{statistics}.{name}") <= bound if sign == "<=" else F.col(f"{statistics}.{name}") > bound
            for name, sign, bound in self.bounds
        ]
        return reduce(Column.__and__, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: str) -> Column:
        """Probability of label 1 as a column expression over a struct column of statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(statistics), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[Rule]:
    """All paths, inner ones too, of the trees in a forest's debug string."""
    rules, path = [], []
    for line in description.splitlines():
        if found := _BOUND.search(line):
            depth = len(line) - len(line.lstrip())
            path = [x for x in path if x[0] < depth]
            path.append((depth, (STATISTICS[int(found[1])], found[2], float(found[3]))))
            rules.append(Rule(tuple(x[1] for x in path)))
        elif "Tree" in line:
            path = []
    return list(dict.fromkeys(rules))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, penalty: float = 0.002, seed: int = 5) -> RuleEnsemble:
    """Learn rules from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    About ``max_rows`` labelled documents are used at most, chosen by a hash of their id.
    NULL labels are ignored.  With one class only, the ensemble has no rules and its
    score is near that class.  Without any labelled document, every score is near 1.
    """
    labels = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    share = max_rows / max(1, labels.count())
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_003)) < share * 1_000_003
    measured = docs.where(chosen).select("doc_id", text_statistics(F.col("text")).alias("s"))
    rows = measured.join(labels.where(chosen), "doc_id").select("s.*", F.col("label").cast("double").alias("label"))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows).checkpoint().coalesce(4)
    share_good = rows.agg(F.mean("label")).first()[0]
    if share_good in (None, 0.0, 1.0):
        return RuleEnsemble((), -6.0 if share_good == 0 else 6.0)
    forest = RandomForestClassifier(numTrees=20, maxDepth=3, subsamplingRate=0.7, seed=seed, minInstancesPerNode=5)
    rules = tree_rules(forest.fit(rows).toDebugString)
    if not rules:
        return RuleEnsemble((), float(np.log(share_good / (1 - share_good))))
    held = rows.select("label", F.struct(*STATISTICS).alias("s")).select(
        "label", *[r.holds("s").cast("double").alias(f"r{k}") for k, r in enumerate(rules)]
    )
    held = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(held.select("label", "features"))
    weighted = [Rule(r.bounds, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleEnsemble(tuple(weighted), float(lasso.intercept))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; NULL and empty texts are scored as texts without words.

    An input column named ``score`` is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "score"]
    nested = docs.select(F.struct(*columns).alias("doc"), text_statistics(F.col("text")).alias("s"))
    return nested.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c != "score"], model.score("s").alias("score"))
