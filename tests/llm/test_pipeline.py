"""The whole pipeline and each operator on odd, empty and clashing tables. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import decontamination, embeddings, language, lines, markov, mixing, secrets, simhash, toxicity

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Names that operators use inside for columns of their own.
CLASHING = ("doc", "own", "rank", "row", "hash", "found", "fp", "root", "place", "key", "marks", "new", "steps", "of", "copies", "copy",
            "shuffle_key", "item_id", "held_out", "score", "source_2", "repository", "owner", "toxic", "kinds")
BENCHMARK = "if Anna buys 12 apples for 3 euros and sells 12 pears to Anna then how much is left after 5 days of trade"


def _sentence(rng, letters):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(rng.randrange(8, 14))) + "."


def _corpus():
    rng = random.Random(12)
    alphabets = {"aa": "abcdefgh", "bb": "ijklmnop"}
    passage = " ".join(_sentence(rng, "abcdefgh") for _ in range(8))
    rows = []
    for i in range(60):
        lang = ("aa", "bb")[i % 2]
        text = "\n".join(" ".join(_sentence(rng, alphabets[lang]) for _ in range(4)) for _ in range(3))
        if i in (4, 10, 20):
            text += "\n" + passage
        rows.append((i, text, lang, "web" if i % 3 else "books"))
    rows += [(100 + i, rows[7][1], "bb", "web") for i in range(5)]  # copies
    rows += [(200, rows[8][1] + "\n" + BENCHMARK, "aa", "web"), (201, None, None, None), (202, "", "aa", "web"), (203, "12 34", None, "web"),
             (None, rows[9][1] + " " + _sentence(rng, "ijklmnop"), "bb", None)]
    return [(*r, None if r[1] is None else len(r[1])) for r in rows], passage


@pytest.fixture()
def corpus(spark, tmp_path):
    rows, passage = _corpus()
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return docs, passage, str(tmp_path)


def test_stages_decide_and_keep_clean_documents(spark, corpus):
    docs, passage, folder = corpus
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    languages, lined, single, clean, mixed = kept.values()
    assert not {201, 202, 203} & languages.keys() and set(range(60)) <= languages.keys()
    assert [i for i, text in lined.items() if passage in text] == [4] and lined.keys() == languages.keys()
    assert set(range(60)) <= single.keys() | {8}
    assert 200 not in clean and single.keys() - clean.keys() <= {200}
    assert mixed.keys() <= clean.keys()


def test_pipeline_runs_over_a_folder(spark, corpus):
    found = corpus_pipeline.run(spark, corpus[2])
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy", "shuffle_key"] and found.count() > 20


def _runs(docs, benchmark):
    """Every operator on documents, by name, as a function of the documents."""
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), F.lit("x").alias("text"))
    return {
        "lines": lambda d: lines.drop_repeated_chunks(d),
        "secrets": lambda d: secrets.scan_secrets(d, "doc_id", "source"),
        "simhash": lambda d: simhash.simhash_groups(d),
        "one per group": lambda d: simhash.keep_one_per_group(d),
        "language": lambda d: language.keep_identified(d, language.train_filter(d)),
        "toxicity": lambda d: d.select("doc_id", toxicity.toxicity(F.col("text"), toxicity.train(d, labels))),
        "mixing": lambda d: mixing.mix_sources(d),
        "found items": lambda d: decontamination.find_contaminated(d, benchmark),
        "clean": lambda d: decontamination.drop_contaminated(d, benchmark),
        "markov": lambda d: markov.score_texts(d, F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))),
    }


def test_operators_take_any_other_columns_and_empty_tables(spark, corpus):
    docs = corpus[0]
    wide = docs.select("*", *(F.lit(name).alias(name) for name in CLASHING))
    benchmark = spark.createDataFrame([(1, BENCHMARK, "x")], "item_id bigint, text string, doc_id string")
    for name, run in _runs(docs, benchmark).items():
        assert run(wide).count() == run(docs).count() > 0, name
        assert run(wide.limit(0)).count() == 0, name


def test_operators_take_long_texts_nulls_and_repeated_rows(spark):
    rng = random.Random(13)
    long = "\n".join(_sentence(rng, "abcdefgh") for _ in range(20_000)) + " " + BENCHMARK
    rows = [(1, long, "aa", "web", len(long)), (None,) * 5, (None,) * 5, (2, "a" * 1_000_000, "aa", None, None), (3, BENCHMARK, None, "web", None)]
    rows += [(4, _sentence(rng, "abcdefgh"), "aa", "web", 1)] * 3
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(1, BENCHMARK)], "item_id bigint, text string")
    counts = {name: run(docs).count() for name, run in _runs(docs, benchmark).items() if name not in ("mixing", "language")}
    every = dict.fromkeys(("lines", "secrets", "simhash", "toxicity", "markov"), 8)
    assert counts == every | {"one per group": 5, "found items": 2, "clean": 6}
    assert {r.doc_id for r in language.keep_identified(docs, language.train_filter(docs)).collect()} >= {1, 4}
    # Equal rows are repeated equally often, each copy on its own.
    copies = mixing.mix_sources(docs, total=5.0).where("doc_id = 4").groupBy("copy").count().collect()
    assert copies and all(r["count"] == 3 for r in copies)


def test_empty_and_repeated_vectors(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [2.0, 0.0], "b"), (None, [0.0, 1.0], "c"), (3, None, "d")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, links string")
    got = sorted((r.vec_id or -1, r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(table).collect())
    assert got == [(-1, 0, None), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0
