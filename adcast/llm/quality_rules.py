"""Quality rules that are learned from labelled texts and read like rules written by hand.

Every text is described by a few counts. From the shares of these counts in
labelled texts, sequential covering learns a decision list: each rule is a
conjunction of thresholds, grown one threshold at a time on part of the texts to
cover bad ones and no good ones, then cut back on the other part to what holds
there too. The texts that a rule covers are set aside before the next rule is
learned. The list becomes one Spark expression, so applying it needs no Python.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adcast.llm.common import read_table, word_blocks

#: At most so many labelled texts are learned from.
FIT_TEXTS = 20_000
WINDOW_WORDS = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: A rule must be right for this share of the texts that it covers, also among those it was not grown on.
MIN_PRECISION = 0.95
#: A rule covers at least so many bad texts of either part.
MIN_COVERED = 2
MAX_CONDITIONS = 4

WHITE_SPACE = b" \t\n\v\f\r"
SPACED = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_echoes"]

#: What rules may ask for: a count in relation to another.
SHARES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "echoes_per_word": ("n_echoes", "n_words"),  # a word like the one before
}


def repeated_words(hashes: np.ndarray, window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window that occurs more than once, given the words' 64-bit hashes."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(windows, repeated))
    change = np.zeros(len(hashes) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def text_counts(text: str | None) -> tuple[int, ...]:
    """COUNTS of a text. Words are what stands between ASCII white space; a null text has none."""
    data = (text or "").encode()

    def number(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    blocks = [np.fromiter(map(hash, words), np.int64, len(words)) for words in word_blocks(data.translate(SPACED))]
    hashes = np.concatenate(blocks).view(np.uint64) if blocks else np.zeros(0, np.uint64)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(hashes), len(text or "") - number(WHITE_SPACE), number(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(hashes), len(lines), number(CAPITALS), number(MARKS), int(np.count_nonzero(hashes[1:] == hashes[:-1])))


_COUNTS_TYPE = StructType()
for _name in COUNTS:
    _COUNTS_TYPE.add(_name, "long")


@F.pandas_udf(_COUNTS_TYPE)
def counts_of(texts: pd.Series) -> pd.DataFrame:
    """``text_counts`` of each text."""
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)


class Condition(NamedTuple):
    """``share`` is at least (``above``) or below ``limit``."""

    share: str
    above: bool
    limit: float

    def holds(self, shares: pd.DataFrame) -> np.ndarray:
        return (shares[self.share].to_numpy() >= self.limit) == self.above

    def column(self) -> Column:
        share = _share(*SHARES[self.share])
        return share >= self.limit if self.above else share < self.limit


Rule = list[Condition]


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _best_condition(shares: pd.DataFrame, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition that gains most: bad texts kept times how much surer a text is to be bad than before."""
    best, before = (0.0, None), np.log2(bad.mean())
    for name in SHARES:
        values = shares[name].to_numpy()
        order = np.argsort(values, kind="stable")
        cuts = np.flatnonzero(np.diff(values[order])) + 1  # a limit lies between two different values
        below, bad_below = cuts, np.cumsum(bad[order])[cuts - 1]
        for above, covered, hit in ((False, below, bad_below), (True, len(bad) - below, bad.sum() - bad_below)):
            gains = hit * (np.log2(np.maximum(hit, 1e-9) / covered) - before)
            if len(gains) and gains.max() > best[0]:
                cut = cuts[gains.argmax()]
                best = gains.max(), Condition(name, above, float(values[order][cut - 1:cut + 1].mean()))
    return best


def _covered(rule: Rule, shares: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(shares), bool), *(c.holds(shares) for c in rule)])


def _grow(shares: pd.DataFrame, bad: np.ndarray) -> Rule:
    rule: Rule = []
    while len(rule) < MAX_CONDITIONS:
        covered = _covered(rule, shares)
        if bad[covered].all():
            break
        _, condition = _best_condition(shares[covered], bad[covered])
        if condition is None:
            break
        rule.append(condition)
    return rule


def _prune(rule: Rule, shares: pd.DataFrame, bad: np.ndarray) -> Rule:
    """The shortest beginning of ``rule`` for which bad texts outweigh good ones most."""
    def worth(size: int) -> float:
        covered = bad[_covered(rule[:size], shares)]
        return (2 * covered.sum() - len(covered)) / max(1, len(covered))
    return rule[:max(range(1, len(rule) + 1), key=worth)] if rule else rule


def learn_rules(shares: pd.DataFrame, bad: np.ndarray, min_precision: float = MIN_PRECISION) -> list[Rule]:
    """The decision list for texts with these SHARES, of which some are ``bad``. Every third row is for pruning."""
    held = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    while bad[~held].any():
        rule = _prune(_grow(shares[~held], bad[~held]), shares[held], bad[held])
        covered = _covered(rule, shares)
        parts = [bad[covered & part] for part in (held, ~held)]
        if not rule or any(p.sum() < max(MIN_COVERED, min_precision * len(p)) for p in parts):
            break
        rules.append(rule)
        shares, bad, held = shares[~covered], bad[~covered], held[~covered]
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that covers a row with COUNTS, or null."""
    number = F.lit(None).cast("int")
    for i in range(len(rules), 0, -1):
        number = F.when(np.logical_and.reduce([c.column() for c in rules[i - 1]]), i).otherwise(number)
    return number


def base_failed() -> Column:
    """Whether a row with COUNTS has too few words or too many repeated ones to be judged at all."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality",
              fit_texts: int = FIT_TEXTS) -> list[Rule]:
    """Rules for bad texts (quality 0), learned from up to ``fit_texts`` labelled ones that pass the base checks.

    Rows without an id or a label teach nothing. Without bad or without good
    texts there are no rules.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(quality_col).alias("quality")).dropna()
              .withColumn("order", F.xxhash64("id")).orderBy("order", "id", "quality").limit(fit_texts))
    # A function that may change its mind is not run again for the filter.
    counts = counts_of.asNondeterministic()(F.col(text_col))
    rows = (docs.select(F.col(id_col).alias("id"), counts.alias("counts")).join(chosen, "id")
            .select("order", "id", "quality", "counts.*").where(~base_failed())
            .select("order", "id", "quality", *[_share(*of).alias(name) for name, of in SHARES.items()]))
    # At most one small row per chosen text.
    found = rows.toPandas().sort_values(["order", "id", *SHARES], ignore_index=True)
    return learn_rules(found[list(SHARES)], found["quality"].to_numpy() == 0) if found["quality"].nunique() > 1 else []


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``docs`` with COUNTS, ``base_failed``, ``rule`` (the rule that rejects the text, or null) and ``kept``.

    Columns of these names are replaced. Null and empty texts fail the base checks.
    """
    new = {*COUNTS, "base_failed", "rule", "kept"}
    own = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    counted = docs.select(*own, counts_of(F.col(f"`{text_col}`")).alias("counts")).select(*own, "counts.*")
    failed = F.col("base_failed")
    return (counted.withColumn("base_failed", base_failed()).withColumn("rule", F.when(~failed, rule_number(rules)))
            .withColumn("kept", ~failed & F.col("rule").isNull()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts and the rule that decided it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judge(docs, fit_rules(docs, read_table(spark, tables_dir, "labels")))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "rule")
