"""Differences read from fingerprints against plain multisets of paragraphs, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quire.llm.sketches import compare_versions

VERSIONS = "doc_id bigint, text string, new string, other string"


def _paragraphs(text):
    return Counter((text or "").replace("\n", "\n\0").replace(". ", ". \0").split("\0"))


def _likeness(old, new):
    size = lambda paragraphs: sum(len(p.encode()) * n for p, n in paragraphs.items())
    both = size(_paragraphs(old)) + size(_paragraphs(new))
    return 2 * size(_paragraphs(old) & _paragraphs(new)) / both if both else 1.0


def _check(spark, rows):
    found = compare_versions(spark.createDataFrame(rows, VERSIONS), "text", ["new", "other"]).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1:] for r in rows}
    prints = {}
    for row in found:
        text, *versions = texts[row.doc_id]
        prints.setdefault(row.fingerprint, set()).add(text or "")
        for version, told in zip(versions, (row.new, row.other)):
            prints.setdefault(told.fingerprint, set()).add(version or "")
            assert told.likeness == pytest.approx(_likeness(text, version), abs=1e-12)
            assert len(told.removed) == (_paragraphs(text) - _paragraphs(version)).total()
            assert len(told.added) == (_paragraphs(version) - _paragraphs(text)).total()
    return prints


def test_random_edits(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(rng.choice(["red", "green", "blue", "über"]) + str(rng.randrange(40)) for _ in range(n))
    text = lambda n: "".join(words(rng.randrange(1, 9)) + rng.choice([". ", "\n", "\n\n"]) for _ in range(n))
    rows = []
    for i in range(300):
        old = text(rng.choice([0, 1, 3, 20, 200]))
        cut = rng.randrange(len(old) + 1)
        rows.append((i, old, old[:cut] + text(rng.randrange(5)) + old[cut:], text(rng.choice([1, 30]))))
    assert all(len(texts) == 1 for texts in _check(spark, rows).values())


def test_nulls_repeats_and_long_texts(spark):
    line = "the same line\n"
    long = "".join(f"line {i}\n" for i in range(60_000))
    _check(spark, [(1, None, "", "a"), (2, line * 500, line * 700, line), (3, long, long[9:], ""), (4, "x" * 3_000_000, "x", None), (5, "a\0b. \0c", "a\0b", "\0")])


def test_equal_texts_have_equal_fingerprints(spark):
    row = compare_versions(spark.createDataFrame([(1, "a\nb", "a\nb", "b\n")], VERSIONS), "text", ["new", "other"]).first()
    assert row.fingerprint == row.new.fingerprint != row.other.fingerprint and row.new.likeness == 1.0


def test_no_rows_and_other_columns(spark):
    assert compare_versions(spark.createDataFrame([], VERSIONS), "text", ["new", "other"]).count() == 0
    table = spark.createDataFrame([(1, "a", "b", {"k": [1]}, 2.5)], "`doc id` bigint, text string, new string, rows map<string,array<int>>, likeness double")
    row = compare_versions(table, "text", ["new"]).first()
    assert row["doc id"] == 1 and row.rows == {"k": [1]} and row.likeness == 2.5 and row.new.likeness == 0.0
