"""Text counts against plain regular expressions, and rules against a planted fault. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from adcast.llm.quality_rules import fit_rules, judge, text_counts

SCHEMA = "doc_id long, text string, kept string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words, covered, seen, repeated_lines = WORD.findall(text), set(), set(), 0
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    for i in range(len(words) - 7):
        if windows[tuple(words[i:i + 8])] > 1:
            covered |= set(range(i, i + 8))
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_counts():
    pick = random.Random(1)
    texts = ["", " \n\t ", "a", " ", "a b c d e f g h " * 2, "a " * 9, "Ü\vß\fé\r#*", "same\nsame\n same\n\n \nsame", "x " * 300_000,
             " " * 1_000_000, "\n" * 1_000_000]
    texts += ["".join(pick.choices("ab#\n ü\t", k=400)) for _ in range(50)]
    for text in texts:
        assert text_counts(text)[:5] == plain_counts(text)
    assert text_counts(None) == text_counts("")


def sentence(pick, n=40):
    return " ".join(pick.choice(["river", "house", "green", "walks", "seven", "often", "under", "light"]) + str(pick.randrange(99)) for _ in range(n))


def table(spark, n=400):
    """Every fifth text is bad: half of these are full of symbols, half are shouted."""
    pick, rows, labels = random.Random(2), [], []
    for i in range(n):
        text, bad = sentence(pick), i % 5 == 0
        if bad:
            text = text.replace(" ", " ## ") if i % 2 else text.upper()
        rows.append((i, text, "x", "y"))
        labels.append((i, int(not bad)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_planted_faults_are_found(spark):
    docs, labels = table(spark)
    rules = fit_rules(docs, labels.where("doc_id < 250").union(spark.createDataFrame([(None, 0), (3, None)], labels.schema)))
    assert len(rules) == 2
    judged = judge(docs, rules).where("doc_id >= 250").collect()
    assert all(r.kept == (r.doc_id % 5 != 0) == (r.rule is None) for r in judged)


def test_without_labels_only_the_base_checks_count(spark):
    docs, labels = table(spark, 20)
    docs = docs.union(spark.createDataFrame([(100, None, "x", "y"), (101, "too short", "x", "y"), (None, "a b c d e f g h " * 5, "x", "y")], SCHEMA))
    for some in (labels.where("false"), labels.where("quality = 1")):
        rules = fit_rules(docs, some)
        assert rules == []
        judged = judge(docs, rules).collect()
        assert len(judged) == 23
        assert {r.doc_id for r in judged if not r.kept} == {100, 101, None}


def test_no_documents(spark):
    docs, labels = table(spark, 5)
    assert judge(docs.where("false"), fit_rules(docs.where("false"), labels)).count() == 0


def test_noise_teaches_no_rule(spark):
    docs, _ = table(spark)
    good = docs.where("doc_id % 5 != 0")
    labels = good.selectExpr("doc_id", "cast(crc32(cast(doc_id as string)) % 4 > 0 as int) as quality")
    assert fit_rules(good, labels) == []
