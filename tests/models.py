"""Plain-Python models of the company dimension rules, used to check the Spark jobs.

They work on lists of dicts, one whole dimension at a time, so they are only
for small test inputs.
"""

from __future__ import annotations


def sort_key(values):
    """Order tuples that may hold NULLs (NULL first)."""
    return tuple((v is not None, v if v is not None else 0) for v in values)


def _valid(r) -> bool:
    return (r["symbol"] is not None and len(r["symbol"]) <= 10
            and (r["company_name"] is None or len(r["company_name"]) <= 255)
            and (r["sector"] is None or len(r["sector"]) <= 100))


def clean(rows):
    """Valid, distinct (symbol, name, sector, date) rows without conflicting dates."""
    distinct = {(r["symbol"], r["company_name"], r["sector"], r["effective_date"]) for r in rows if _valid(r)}
    per_date = {}
    for s, n, sec, d in distinct:
        per_date.setdefault((s, d), []).append((n, sec))
    return sorted(((s, n, sec, d) for s, n, sec, d in distinct if len(per_date[(s, d)]) == 1), key=sort_key)


def merge(dim, rows):
    """Apply one batch to a dimension (list of version dicts with keys); returns the new dimension."""
    dim = [dict(v) for v in dim]
    by_symbol = {}
    for s, n, sec, d in clean(rows):
        by_symbol.setdefault(s, []).append((d, n, sec))
    added = []
    for symbol, items in by_symbol.items():
        items.sort(key=lambda t: t[0])
        versions = sorted((v for v in dim if v["symbol"] == symbol), key=lambda v: v["start_date"])
        current = next((v for v in versions if v["is_current"]), None)
        remaining = []
        for d, n, sec in items:
            if current is not None and d <= current["start_date"]:
                continue  # either a replay (ignored) or backdated (rejected); neither changes the dimension
            remaining.append((d, n, sec))
        prev = (current["company_name"], current["sector"]) if current else None
        opened = []
        for d, n, sec in remaining:
            if prev is None or (n, sec) != prev:
                opened.append((d, n, sec))
                prev = (n, sec)
        if not opened:
            continue
        if current is not None:
            current["end_date"], current["is_current"] = opened[0][0], False
        for i, (d, n, sec) in enumerate(opened):
            end = opened[i + 1][0] if i + 1 < len(opened) else None
            added.append({"symbol": symbol, "company_name": n, "sector": sec, "start_date": d,
                          "end_date": end, "is_current": end is None})
    top = max((v["company_sk"] for v in dim), default=0)
    for i, v in enumerate(sorted(added, key=lambda v: (v["symbol"], v["start_date"]))):
        v["company_sk"] = top + 1 + i
    return dim + added


def build(rows):
    """The dimension built from all rows at once."""
    return merge([], rows)


def replay(rows):
    """Apply the rows one received day at a time, from an empty dimension."""
    dim = []
    for day in sorted({r["received_on"] for r in rows}):
        dim = merge(dim, [r for r in rows if r["received_on"] == day])
    return dim


def as_tuples(dim):
    return sorted(((v["company_sk"], v["symbol"], v["company_name"], v["sector"], v["is_current"],
                    v["start_date"], v["end_date"]) for v in dim), key=sort_key)
