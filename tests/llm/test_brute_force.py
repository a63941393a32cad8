"""Operators against plain Python versions, on random rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from quire.llm import chats, decontamination, secrets


def test_folded_chats_equal_a_replay_of_the_log(spark):
    # Made-up chat events; some stand in the log twice.
    rng = random.Random(5)
    log = [(conv, seq, rng.randrange(3), rng.choice(["text", "text", "text", "edit", "regenerate"]), rng.choice([None, "user", "assistant"]),
            rng.choice([None, "", "a", "bc ", "é\n"])) for conv in range(30) for seq in range(rng.randrange(25))]
    want: dict[tuple[int, int], tuple[str | None, str]] = {}
    for conv, _, message, kind, role, text in log:
        old_role, old = want.get((conv, message), (None, ""))
        want[conv, message] = role or old_role, ("" if kind in chats.RESETS else old) + (text or "")
    repeated = log + rng.sample(log, 80)
    rng.shuffle(repeated)
    schema = "conv_id bigint, seq bigint, message bigint, kind string, role string, text string"
    folded = chats.fold_events(spark.createDataFrame(repeated, schema))
    assert {(r.conv_id, r.message): (r.role, r.text) for r in folded.collect()} == want
    assert chats.render_chats(chats.fold_events(spark.createDataFrame([], schema))).count() == 0


def test_secret_digests_equal_a_search_by_pattern(spark, tmp_path):
    # Made-up credentials and near misses, glued together at random.
    rng = random.Random(6)
    pieces = ["password=", "Secret: '", "api_key", "TOKEN = ", "abcdef123456", "AKIA", "AKIAABCDEFGH234567", "Z9", "0123456789abcdef", "deadbeef", "é𝄞", " ", "\n", "==", '"', "short"]
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(300))]
    docs = [(i, t, f"source {i % 7}") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    patterns = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
                ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    want = {}
    for i, text, _ in docs:
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, fits) in enumerate(patterns) for m in re.finditer(pattern, text or "") if fits(m)]
        told = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        want[i] = (*(sum(s[3] == kind for s in spans) for kind, *_ in patterns), hashlib.sha256(told.encode()).hexdigest())
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert got == want and sum(n for n, *_ in want.values()) > 50


def test_contaminated_documents_equal_a_comparison_of_all_pairs(spark, tmp_path):
    # Made-up questions of plain words; documents hold them whole, with some words exchanged, or not at all.
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    items = [rng.choices(words, k=rng.randrange(5, 60)) for _ in range(40)]
    docs = []
    for _ in range(200):
        held = list(rng.choice(items))
        for at in rng.sample(range(len(held)), min(len(held), rng.randrange(4))):
            held[at] = rng.choice(words)
        docs.append(rng.choices(words, k=rng.randrange(30)) + held + rng.choices(words, k=rng.randrange(30)))
    for name, rows, key in (("benchmark", items, "item_id"), ("documents", docs, "doc_id")):
        spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)] + [(900, None), (901, "")], f"{key} bigint, text string").write.parquet(str(tmp_path / f"{name}.parquet"))
    runs = lambda row: {tuple(row[i:i + 5]) for i in range(len(row) - 4)}
    want = {(d, i): len(runs(item) & runs(doc)) / len(runs(item)) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    got = {(r.doc_id, r.item_id): r.overlap for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect()}
    assert got == {pair: share for pair, share in want.items() if share >= 0.8} and 50 < len(got) < 200
