"""Settings queries against a Python model of typed reads with documented defaults."""

from __future__ import annotations

import json
import os

import pytest

from quire.plans import manuscripts as plans
from quire.plans import reports
from tests.oracle import duck, normalize

PAGE = {"pageSize": "letter", "orientation": "portrait", "margins.top": 25.0, "margins.bottom": 25.0,
        "margins.left": 28.0, "margins.right": 28.0, "margins.unit": "mm", "paraSpacing": 3.0, "paraIndent": 7.0}
TYPO = {"body.font": "times", "body.size": 11.0, "body.lineHeight": 1.5, "body.color": "#1a1a1a",
        "chapter.font": "same", "chapter.size": 22.0, "chapter.color": "#1a1a1a", "h2.font": "same",
        "h2.color": "#1a1a1a", "h3.font": "same", "h3.color": "#1a1a1a"}


def load(text):
    try:
        return json.loads(text) if text is not None else {}
    except ValueError:
        return {}


def get(doc, path, default):
    cur = doc
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return default
        cur = cur[part]
    if isinstance(default, bool):
        return cur if isinstance(cur, bool) else default
    if isinstance(default, float):
        return float(cur) if isinstance(cur, (int, float)) and not isinstance(cur, bool) else default
    return cur if isinstance(cur, str) else default


def flat(row):
    page, typo, layout = load(row["page_settings"]), load(row["typography"]), load(row["layout"])
    body = get(typo, "body.font", "times")

    def font(key):
        f = get(typo, key, "same")
        return body if f == "same" else f

    return (row["id"], *[get(page, k, PAGE[k]) for k in PAGE], body, get(typo, "body.size", 11.0),
            get(typo, "body.lineHeight", 1.5), get(typo, "body.color", "#1a1a1a"), font("chapter.font"),
            get(typo, "chapter.size", 22.0), font("h2.font"), font("h3.font"),
            *[get(layout, k, True) for k in ("showPageNums", "showToc", "coverPage", "chapterBreak")])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def builds(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    con = duck(data_dir)
    cur = con.execute("SELECT b.*, a.tier AS owner_tier FROM builds b LEFT JOIN accounts a ON a.user_id = b.user_id")
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    con.close()
    return data_dir, rows


def _same(df, expected):
    assert normalize(tuple(r) for r in df.collect()) == normalize(expected)


def test_flatten_settings(spark, builds):
    data_dir, rows = builds
    _same(plans.flatten_settings(spark, data_dir), [flat(r) for r in rows])


def test_lint_typography(spark, builds):
    data_dir, rows = builds
    want = []
    for r in rows:
        f = flat(r)
        size, height, margins = f[11], f[12], [m * 72 / 25.4 for m in f[3:7]]
        if not 10 <= size <= 12:
            want.append((r["id"], "body_size"))
        if not 1.4 <= height <= 1.6:
            want.append((r["id"], "line_height"))
        ranges = {"sixbynine": (54, 72), "letter": (72, 90)}
        if f[1] in ranges and any(not ranges[f[1]][0] <= m <= ranges[f[1]][1] for m in margins):
            want.append((r["id"], "margins"))
        if f[9] > 0 and f[8] > 0:
            want.append((r["id"], "indent_and_spacing"))
    _same(plans.lint_typography(spark, data_dir), want)


def test_gate_builds(spark, builds):
    data_dir, rows = builds
    want = []
    for r in rows:
        tier = r["owner_tier"]
        if tier not in ("free", "starter", "author", "publisher"):
            continue
        typo, layout = load(r["typography"]), load(r["layout"])
        body = get(typo, "body.font", "times")
        fonts = [body] + [body if get(typo, f"{h}.font", "same") == "same" else get(typo, f"{h}.font", "same")
                          for h in ("chapter", "h2", "h3")]
        colours = [get(typo, f"{h}.color", "#1a1a1a") for h in ("body", "chapter", "h2", "h3")]
        free, low = tier == "free", tier in ("free", "starter")
        cap = {"free": 20, "starter": 100}.get(tier)
        want.append((r["id"], tier, bool(cap is not None and r["page_count"] is not None and r["page_count"] > cap),
                     free, free and any(f not in ("times", "helvetica", "courier") for f in fonts),
                     free and (r["cover_front"] is not None or r["cover_back"] is not None),
                     low and get(layout, "showToc", True), low and any(c != "#1a1a1a" for c in colours)))
    _same(reports.gate_builds(spark, data_dir), want)


def test_settings_usage_by_tier(spark, builds):
    data_dir, rows = builds
    groups: dict = {}
    for r in rows:
        key = (r["owner_tier"], get(load(r["page_settings"]), "pageSize", "letter"),
               get(load(r["typography"]), "body.font", "times"))
        groups.setdefault(key, []).append(r["user_id"])
    _same(plans.settings_usage_by_tier(spark, data_dir), [(*k, len(v), len(set(v))) for k, v in groups.items()])
