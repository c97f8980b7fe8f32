"""Infer the mixture of languages in each document.

A document is read as words drawn from several languages in unknown proportions.  A
word's likelihood in a language comes from character trigrams counted in labelled
texts; expectation-maximisation then estimates the proportions.  The set of languages
is chosen by penalised likelihood: one language at first, then the next most likely
one is admitted as long as it improves the likelihood by more than the penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recobro.sources.storage import checkpoint_root

#: Trigram hashes are folded into this many counters.
N_GRAM_SLOTS = 1 << 16
EM_STEPS = 12
#: A table of this many languages at most is sent to every executor.
BROADCAST_LANGUAGES = 10_000
NO_LANGUAGE = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each trigram slot (rows) in each language (columns)."""

    languages: list[str]
    log_likelihood: np.ndarray


def trigram_slots(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the trigrams of all words (with a space on either side), and where each word's trigrams start."""
    padded = f"  {text.lower()}  "
    codes = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    codes = np.where(letters, codes, 32)
    # A trigram counts for the word that its middle character belongs to.
    middle = np.flatnonzero(letters[1:-1])
    if not len(middle):
        return middle, middle
    mixed = codes[middle] * np.uint32(0x9E3779B1) + codes[middle + 1] * np.uint32(0x85EBCA6B)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + codes[middle + 2] * np.uint32(0xC2B2AE35)
    starts = np.flatnonzero(np.diff(middle, prepend=-9) > 1)
    return (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x297A2D39) >> np.uint32(16), starts


_letter_table: np.ndarray | None = None


def _letters() -> np.ndarray:
    """Whether each code point is a letter; built once in each process."""
    global _letter_table
    if _letter_table is None:
        _letter_table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letter_table


def fit(docs: DataFrame, docs_per_language: int = 2000, smoothing: float = 0.5) -> LanguageModel:
    """Learn trigram likelihoods from rows with ``text`` and a non-null ``lang``.

    At most about ``docs_per_language`` documents of each language are read, chosen by a
    hash of their text; all of them where a language has fewer.  Without labelled text
    the model knows no language and every prediction is ``und``.
    """
    checkpoint_root(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").agg((F.lit(float(docs_per_language)) / F.count("*")).alias("share")).checkpoint()
    # With a row per language on every executor, the draw is a filter and no text is shuffled.
    shares = F.broadcast(counts) if counts.count() <= BROADCAST_LANGUAGES else counts
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.join(shares, "lang").where(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = np.bincount(trigram_slots(text)[0], minlength=N_GRAM_SLOTS)
                totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            slots = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": found[slots]})

    rows = (
        sample.mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((N_GRAM_SLOTS, len(languages)), smoothing)
    table[rows["slot"], [languages.index(x) for x in rows["lang"]]] += rows["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _em(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions and log-likelihood of words (rows) drawn from languages (columns)."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(EM_STEPS):
        joint = likelihood * shares
        shares = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
    return shares, float(np.log(likelihood @ shares).sum())


def mixture(text: str, model: LanguageModel, penalty: float = 3.0) -> dict[str, float]:
    """Language proportions of one text, largest first; empty if it has no letter.

    ``penalty`` times the logarithm of the number of words is the price of each further
    language.  Ties go to the language that sorts first.
    """
    slots, starts = trigram_slots(text)
    if not len(slots) or not model.languages:
        return {}
    words = np.add.reduceat(model.log_likelihood[slots], starts, axis=0).astype(np.float64)
    peak = words.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(words - peak, -60.0))
    totals = (words - peak).sum(axis=0)
    chosen = [int(np.argmax(totals))]
    shares, best = np.ones(1), float(np.log(likelihood[:, chosen[0]]).sum())
    price = penalty * np.log(len(starts) + 1)
    while len(chosen) < len(model.languages):
        # The words that the chosen languages explain worst speak for the next one.
        gain = np.log1p(likelihood / (likelihood[:, chosen] @ shares)[:, None]).sum(axis=0)
        gain[chosen] = -np.inf
        wider = [*chosen, int(np.argmax(gain))]
        new_shares, new = _em(likelihood[:, wider])
        if new - best <= price:
            break
        chosen, shares, best = wider, new_shares, new
    order = sorted(range(len(chosen)), key=lambda k: (-shares[k], model.languages[chosen[k]]))
    return {model.languages[chosen[k]]: float(shares[k]) for k in order}


def predict(docs: DataFrame, model: LanguageModel, extra: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (its proportion) and ``languages`` (all proportions) of every row.

    Reads only ``doc_id`` and ``text``.  A NULL text or one without a letter gives
    ``und`` with score 0 and no proportions.  ``extra`` adds columns computed from ``doc_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [mixture(x, shared.value) if x else {} for x in batch.pop("text")]
            batch["lang_pred"] = [next(iter(x), NO_LANGUAGE) for x in found]
            batch["score"] = [min(1.0, next(iter(x.values()), 0.0)) for x in found]
            batch["languages"] = found
            yield batch

    rows = docs.select("doc_id", *[c.alias(name) for name, c in (extra or {}).items()], "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInPandas(infer, f"{schema}, lang_pred string, score double, languages map<string,double>")
