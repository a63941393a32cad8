"""Manuscript jobs against a line-by-line Python model of the markup rules."""

from __future__ import annotations

import os

import pytest
from quire.plans import manuscripts as plans
from tests import markup_model as mm
from tests.oracle import duck, normalize


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    con = duck(data_dir)
    docs = con.execute("SELECT id, content, word_count FROM builds").fetchall()
    con.close()
    return data_dir, docs


def _filled(docs):
    return [(i, c) for i, c, _ in docs if c]


def _same(df, expected):
    assert normalize(tuple(r) for r in df.collect()) == normalize(expected)


def test_split_blocks(spark, corpus):
    data_dir, docs = corpus
    _same(plans.split_blocks(spark, data_dir), [(i, *b) for i, c in _filled(docs) for b in mm.blocks(c)])


def test_build_toc(spark, corpus):
    data_dir, docs = corpus
    got = plans.build_toc(spark, data_dir)
    _same(got.drop("anchor"), [(i, *e) for i, c in _filled(docs) for e in mm.toc(c)])
    anchors = got.groupBy("build_id", "anchor").count().where("count > 1").count()
    assert anchors == 0
    assert got.where(~got.anchor.rlike("^[a-z0-9-]+$")).count() == 0


def test_split_chapters(spark, corpus):
    data_dir, docs = corpus
    _same(plans.split_chapters(spark, data_dir), [(i, *ch) for i, c in _filled(docs) for ch in mm.chapters(c)])


def test_extract_spans(spark, corpus):
    data_dir, docs = corpus
    want = [(i, no, k + 1, kind, text) for i, c in _filled(docs) for no, line in enumerate(mm.lines(c), 1)
            for k, (kind, text) in enumerate(mm.spans(line))]
    _same(plans.extract_spans(spark, data_dir), want)


def test_extract_links(spark, corpus):
    data_dir, docs = corpus
    want = [(i, no, k + 1, label, url) for i, c in _filled(docs) for no, line in enumerate(mm.lines(c), 1)
            for k, (label, url) in enumerate(mm.links(line))]
    _same(plans.extract_links(spark, data_dir), want)


def test_extract_tables(spark, corpus):
    data_dir, docs = corpus
    _same(plans.extract_tables(spark, data_dir), [(i, *cell) for i, c in _filled(docs) for cell in mm.tables(c)])


def test_extract_lists(spark, corpus):
    data_dir, docs = corpus
    _same(plans.extract_lists(spark, data_dir), [(i, *item) for i, c in _filled(docs) for item in mm.bullets(c)])


def test_count_words(spark, corpus):
    data_dir, docs = corpus
    _same(plans.count_words(spark, data_dir), [(i, mm.word_count(c)) for i, c, _ in docs])


def test_refresh_build_stats(spark, corpus):
    data_dir, docs = corpus
    want = []
    for i, c, stored in docs:
        n = mm.word_count(c)
        want.append((i, n, stored, n != stored))
    _same(plans.refresh_build_stats(spark, data_dir), want)


def test_lint_structure(spark, corpus):
    data_dir, docs = corpus
    _same(plans.lint_structure(spark, data_dir), [(i, *x) for i, c in _filled(docs) for x in mm.lint(c)])


def test_lint_emphasis(spark, corpus):
    data_dir, docs = corpus
    want = []
    for i, c in _filled(docs):
        words, emph = mm.word_count(c), mm.emphasised(c)
        want.append((i, words, emph, 10 * emph > words))
    _same(plans.lint_emphasis(spark, data_dir), want)


def test_manuscript_outline(spark, corpus):
    data_dir, docs = corpus
    _same(plans.manuscript_outline(spark, data_dir), [(i, *mm.outline(c)) for i, c in _filled(docs)])


def test_replace_span(spark, corpus):
    data_dir, docs = corpus
    want = []
    for i, c, _ in docs:
        hit = c is not None and plans.DIVIDER_PATTERN in c
        want.append((i, c.replace(plans.DIVIDER_PATTERN, plans.DIVIDER_REPLACEMENT, 1) if hit else c, hit))
    _same(plans.replace_span(spark, data_dir), want)


def test_render_books(spark, corpus):
    data_dir, docs = corpus
    _same(plans.render_books(spark, data_dir), [(i, mm.book(c)) for i, c in _filled(docs)])
