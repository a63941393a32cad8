"""A line-by-line Python model of the manuscript markup rules, used to check the Spark jobs."""

from __future__ import annotations

import re

SPACE_TAB = " \t"
WORD = re.compile("[^ \\t\\r\\n\\u00a0\\u1680\\u2000-\\u200a\\u202f\\u205f\\u3000]+")
LINK = re.compile(r"\[([^\]]+)\]\(([^)\s]+)\)")


def lines(content):
    return re.split(r"\r?\n", content)


def kind(line):
    t = line.strip(SPACE_TAB)
    if t == "":
        return "blank"
    if t == "---":
        return "rule"
    if t == "***":
        return "divider"
    if re.match(r"#{1,3} ", line):
        return "heading"
    if line.startswith("- "):
        return "bullet"
    if t.startswith("|") and t.endswith("|"):
        return "table_row"
    return "paragraph"


def level(line):
    return len(re.match(r"#+", line).group())


def blocks(content):
    out, current = [], None
    for no, line in enumerate(lines(content), 1):
        k = kind(line)
        if k == "blank":
            current = None
            continue
        if k == "paragraph" and current is not None:
            current["parts"].append(line.strip(SPACE_TAB))
            current["line_count"] += 1
            continue
        lvl = level(line) if k == "heading" else None
        text = {"heading": line[(lvl or 0) + 1:].strip(SPACE_TAB) if lvl else None,
                "bullet": line[2:].strip(SPACE_TAB), "table_row": line.strip(SPACE_TAB),
                "paragraph": None}.get(k)
        block = {"kind": k, "level": lvl, "parts": [line.strip(SPACE_TAB)] if k == "paragraph" else [text],
                 "first_line": no, "line_count": 1}
        out.append(block)
        current = block if k == "paragraph" else None
    return [(i, b["kind"], b["level"], None if b["kind"] in ("rule", "divider") else " ".join(b["parts"]),
             b["first_line"], b["line_count"]) for i, b in enumerate(out, 1)]


def toc(content):
    entries = []
    for line in lines(content):
        if re.match(r"#{1,3} ", line):
            lvl = level(line)
            entries.append((lvl, line[lvl + 1:].strip(SPACE_TAB)))
    out = []
    for i, (lvl, title) in enumerate(entries, 1):
        parent = None
        for j in range(i - 1, 0, -1):
            if entries[j - 1][0] < lvl:
                parent = j
                break
        out.append((i, lvl, title, parent))
    return out


def chapters(content):
    groups = [[None, []]]
    for line in lines(content):
        if line.startswith("# ") and line[2:].strip(SPACE_TAB):
            groups.append([line[2:].strip(SPACE_TAB), []])
        else:
            groups[-1][1].append(line)
    out = []
    for no, (title, body) in enumerate(groups):
        filled = [i for i, x in enumerate(body) if x.strip(SPACE_TAB)]
        if no == 0 and not filled:
            continue
        text = "\n".join(body[filled[0]:filled[-1] + 1]) if filled else ""
        out.append((no, title, text, len(WORD.findall(text))))
    return out


def mask(line):
    parts = line.split("`")
    return "`".join("\x01" * len(p) if i % 2 == 1 and i <= len(parts) - 2 else p for i, p in enumerate(parts))


def spans(line):
    masked = mask(line)
    found = []
    removed = set()
    for m in re.finditer(r"\*\*([^*]+)\*\*", masked):
        found.append((m.start(), 0, "bold", line[m.start(1):m.end(1)]))
        removed.update({m.start(), m.start() + 1, m.end() - 2, m.end() - 1})
    for m in re.finditer(r"__([^_]+)__", masked):
        found.append((m.start(), 2, "underline", line[m.start(1):m.end(1)]))
    keep = [i for i in range(len(masked)) if i not in removed]
    reduced = "".join(masked[i] for i in keep)
    for m in re.finditer(r"\*([^*]+)\*", reduced):
        start, end = keep[m.start()], keep[m.end() - 1]
        found.append((start, 1, "italic", line[start + 1:end]))
    return [(k, t) for _, _, k, t in sorted(found)]


def links(line):
    masked = mask(line)
    return [(line[m.start(1):m.end(1)], line[m.start(2):m.end(2)]) for m in LINK.finditer(masked)]


def cells(line):
    t = line.strip(SPACE_TAB)
    return [c.strip(SPACE_TAB) for c in t[1:-1].split("|")] if len(t) >= 2 else [""]


def tables(content):
    out, runs, run = [], [], []
    for line in lines(content) + [""]:
        if kind(line) != "blank" and line.strip(SPACE_TAB).startswith("|") and line.strip(SPACE_TAB).endswith("|"):
            run.append(line)
        else:
            if run:
                runs.append(run)
            run = []
    for tno, rows in enumerate(runs, 1):
        header = cells(rows[0])
        rest = rows[1:]
        if rest and re.fullmatch(r"[|\-: \t]*", rest[0].strip(SPACE_TAB)):
            rest = rest[1:]
        for rno, row in enumerate(rest, 1):
            for cno, value in enumerate(cells(row), 1):
                out.append((tno, rno, cno, header[cno - 1] if cno <= len(header) else None, value))
    return out


def bullets(content):
    out, lno, ino, prev = [], 0, 0, False
    for line in lines(content):
        is_b = line.startswith("- ") and line.strip(SPACE_TAB) != "---"
        if is_b:
            if not prev:
                lno, ino = lno + 1, 0
            ino += 1
            out.append((lno, ino, line[2:].strip(SPACE_TAB)))
        prev = is_b
    return out


def word_count(content):
    if content is None:
        return None
    total = 0
    for line in lines(content):
        t = line.strip()
        if t in ("---", "***") or re.fullmatch(r"[|\-:\s]*", t):
            continue
        line = LINK.sub(r"\1", line)
        line = re.sub(r"^#+ ", "", line)
        line = re.sub(r"^(- |> )", "", line)
        line = re.sub(r"[*_`|]", "", line)
        total += len(WORD.findall(line))
    return total


def emphasised(content):
    return sum(len(WORD.findall(text)) for line in lines(content) for _, text in spans(line))


def lint(content):
    issues = []
    all_lines = lines(content)
    prev = 0
    for no, line in enumerate(all_lines, 1):
        if re.match(r"#{1,3} ", line):
            if level(line) > prev + 1:
                issues.append((no, "skipped_level"))
            prev = level(line)
        if re.match(r"#{4,} ", line):
            issues.append((no, "deep_heading"))
    chapter_line, sections = None, 0
    for no, line in enumerate(all_lines + ["# end"], 1):
        if re.match(r"#{1,3} ", line) and level(line) == 1:
            if chapter_line is not None and (sections < 2 or sections > 5):
                issues.append((chapter_line, "section_count"))
            chapter_line, sections = no, 0
        elif re.match(r"#{1,3} ", line) and level(line) == 2:
            sections += 1
    for b in blocks(content):
        if b[1] == "paragraph" and b[5] >= 2:
            issues.append((b[4], "run_on_paragraph"))
    return issues


def outline(content):
    ls = lines(content)
    return (sum(1 for x in ls if x.startswith("# ")), sum(1 for x in ls if x.startswith("## ")),
            sum(1 for x in ls if x.startswith("### ")),
            sum(1 for x in ls if x.startswith("- ") and x.strip(SPACE_TAB) != "---"),
            sum(1 for x in ls if x.strip(SPACE_TAB)[:1] == "|" and x.strip(SPACE_TAB)[-1:] == "|"),
            sum(1 for x in ls if x.strip(SPACE_TAB) == "---"), sum(1 for x in ls if x.strip(SPACE_TAB) == "***"),
            len(ls))


def inline(text):
    """Inline markup as HTML; finished code and link targets are kept aside under numbers."""
    aside = []

    def keep(html):
        aside.append(html)
        return f"\0{len(aside) - 1}\0"

    text = text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")
    text = re.sub(r"`([^`]+)`", lambda m: keep(f"<code>{m[1]}</code>"), text)
    text = LINK.sub(lambda m: keep(f'<a href="{m[2]}">') + m[1] + "</a>", text)
    for pattern, tag in ((r"\*\*([^*]+)\*\*", "strong"), (r"__([^_]+)__", "u"), (r"\*([^*]+)\*", "em")):
        text = re.sub(pattern, rf"<{tag}>\1</{tag}>", text)
    while "\0" in text:
        text = re.sub("\0(\\d+)\0", lambda m: aside[int(m[1])], text)
    return text


def book(content):
    """The HTML of a manuscript, one line after the other."""
    out, group = [], None
    tags = {"- ": "ul", "> ": "blockquote", "|": "table", "": "p"}

    def close():
        nonlocal group
        if group is not None:
            kind, rows = group
            if kind == "- ":
                body = "".join(f"<li>{inline(r[2:])}</li>" for r in rows)
            elif kind == "|":
                rows = rows[:1] + [r for r in rows[1:2] if r.strip("|-: ")] + rows[2:]
                body = "".join("<tr>" + "".join(f"<td>{inline(c)}</td>" for c in r.split("|")[1:-1]) + "</tr>" for r in rows)
            else:
                body = " ".join(inline(r[len(kind):]) for r in rows)
            out.append(f"<{tags[kind]}>{body}</{tags[kind]}>")
        group = None

    for line in lines(content):
        t = line.strip(SPACE_TAB)
        heading = re.match(r"(#{1,3}) ", line)
        if t in ("", "---", "***") or heading:
            close()
            if heading and t not in ("---", "***"):
                n = len(heading[1])
                out.append(f"<h{n}>{inline(t[n + 1:])}</h{n}>")
            else:
                out.append({"": "", "---": "<hr>", "***": '<hr class="divider">'}[t])
            continue
        kind = line[:2] if line[:2] in ("- ", "> ") else "|" if t[0] == t[-1] == "|" else ""
        if group is None or group[0] != kind:
            close()
            group = (kind, [])
        group[1].append(t)
    close()
    return "".join(out)
