"""Licence texts and notices in documents, by the Dice coefficient over word bigrams.

A licence may stand anywhere: in a comment, within a sentence, below other text.
So every stretch of words that is about as long as a template is compared with it.
A stretch that is like enough holds most of the template's bigrams, and thereby at
least one of its rarest; only where such a bigram stands is a closer look needed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil, floor
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import read_table
from adcast.llm.licence_texts import LICENCE_TEXTS, TELLING_WORDS

LEAST_DICE = 0.8
WORD = re.compile(r"[^\W_]+")
#: What belongs to a notice after its last word.
CLOSING = re.compile(r"[.:;]*")


class Match(NamedTuple):
    """A licence found in text[start:start + length]."""

    licence: str
    dice: float
    start: int
    length: int


class Window(NamedTuple):
    """Bigrams start to end - 1 of a text, which share ``common`` different ones with a template."""

    dice: float
    common: int
    start: int
    end: int


class Template(NamedTuple):
    licence: str
    pairs: frozenset[tuple[str, str]]
    telling: frozenset[str]  # words without which it is another licence
    fewest: int              # different bigrams that a window must share
    longest: int             # bigrams in the longest window


def lower(text: str) -> str:
    """``text`` in lower case, every character at its old place."""
    return text.replace("İ", "I").lower()


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words, without regard to case and punctuation."""
    words = WORD.findall(lower(text))
    return frozenset(zip(words, words[1:]))


def apart(windows: list[tuple[tuple, Window]]) -> list[tuple[tuple, Window]]:
    """Of (rank, window), those that share no word with a window of smaller rank that stays."""
    taken, kept = set(), []
    for rank, window in sorted(windows):
        words = range(window.start, window.end + 1)
        if taken.isdisjoint(words):
            taken.update(words)
            kept.append((rank, window))
    return kept


class Templates:
    """Licence texts by their rarest bigrams."""

    def __init__(self, texts: dict[str, list[str]], least: float):
        self.least, self.all, self.rare = least, [], defaultdict(list)
        for licence, text in ((name, text) for name, options in texts.items() for text in options):
            pairs, words = bigrams(text), WORD.findall(lower(text))
            # A window within the template, and one around it, with just the least coefficient.
            fewest = max(1, ceil(least * len(pairs) / (2 - least) - 1e-9))
            longest = floor((2 - least) / least * (len(words) - 1) + 1e-9)
            telling = frozenset(w for w in words if w.isdigit() or w in TELLING_WORDS)
            # Long words are rare ones. Of so many bigrams, no window can do without all.
            for pair in sorted(pairs, key=lambda p: (-len(p[0] + p[1]), p))[:len(pairs) - fewest + 1]:
                self.rare[pair].append(len(self.all))
            self.all.append(Template(licence, pairs, telling, fewest, longest))

    def windows(self, template: Template, pairs: list[tuple[str, str]], rare: list[int]) -> list[Window]:
        """The windows of ``pairs`` that are most like the template, without overlaps; ``rare`` are the places of its rarest bigrams."""
        found, i = [], 0
        while i < len(rare):
            first = last = rare[i]
            while i < len(rare) and rare[i] < last + 2 * template.longest:
                last, i = rare[i], i + 1
            hits = [at for at in range(max(0, first - template.longest + 1), min(len(pairs), last + template.longest))
                    if pairs[at] in template.pairs]
            if len(hits) >= template.fewest and template.telling <= {word for at in hits for word in pairs[at]}:
                found += self._best_ends(template, pairs, hits)
        return [window for _, window in apart([((-w.dice, w.start), w) for w in found])]

    def _best_ends(self, template: Template, pairs: list[tuple[str, str]], hits: list[int]) -> Iterator[Window]:
        """For each hit that a window can start with, the best such window, unless the one before it is as good and overlaps."""
        held, ahead, before = defaultdict(int), 0, Window(0.0, 0, 0, -1)
        for start in hits:
            while ahead < len(hits) and hits[ahead] < start + template.longest:
                held[pairs[hits[ahead]]] += 1
                ahead += 1
            most = len(held)
            held[pairs[start]] -= 1
            if not held[pairs[start]]:
                del held[pairs[start]]
            if most < template.fewest or start <= before.end and 2 * most / (most + len(template.pairs)) <= before.dice:
                continue
            seen, common, missing, best = set(), 0, set(template.telling), None
            for at in range(start, min(start + template.longest, len(pairs))):
                pair = pairs[at]
                if pair in seen:
                    continue
                seen.add(pair)
                if pair in template.pairs:
                    common += 1
                    missing.difference_update(pair)
                    dice = 2 * common / (len(seen) + len(template.pairs))
                    if not missing and dice >= self.least and (best is None or dice > best.dice):
                        best = Window(dice, common, start, at + 1)
                elif 2 * most / (len(seen) - common + most + len(template.pairs)) < (best.dice if best else self.least):
                    break  # even with all that is still to come
            if best:
                yield best
                before = best

    def scan(self, text: str) -> Iterator[Match]:
        """The licences in ``text`` by place. Where several fit, it is the one that shares most bigrams, then the most alike."""
        plain = lower(text)
        words = WORD.findall(plain)
        if self.rare.keys().isdisjoint(zip(words, words[1:])):
            return
        pairs, places = list(zip(words, words[1:])), defaultdict(list)
        for at, pair in enumerate(pairs):
            for number in self.rare.get(pair, ()):
                places[number].append(at)
        found = [((-w.common, -w.dice, self.all[number].licence, w.start), w)
                 for number, rare in places.items() for w in self.windows(self.all[number], pairs, rare)]
        if found:
            spans = [word.span() for word in WORD.finditer(plain)]
            for rank, window in sorted(apart(found), key=lambda f: f[1].start):
                start, end = spans[window.start][0], CLOSING.match(text, spans[window.end][1]).end()
                yield Match(rank[2], window.dice, start, end - start)


def find_licences(docs: DataFrame, texts: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text",
                  least: float = LEAST_DICE) -> DataFrame:
    """(id, licence, dice, start, length): one row per licence text found; ``start`` and ``length`` count characters.

    ``texts`` holds templates by licence name. Null and empty texts have no
    findings; repeated rows each have theirs. Other columns are ignored.
    """
    templates = Templates(texts or LICENCE_TEXTS, least)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *match) for i, text in zip(batch["id"], batch["text"]) for match in templates.scan(text)]
            if rows:
                yield pd.DataFrame(rows, columns=["id", *Match._fields])

    # As text, an id passes through pandas unchanged even where some ids are null.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    found = rows.mapInPandas(scan, "id string, licence string, dice double, start long, length long")
    return found.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *Match._fields)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, to leave out or credit what may not be trained on freely."""
    return find_licences(read_table(spark, tables_dir, "documents"))
