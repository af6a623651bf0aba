"""Plain-Python versions of the paging and record rules, for checking the
Spark jobs row by row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DATE_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
MISSING = object()


def as_int(v, bits=64):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")) or v != int(v):
            return None
        n = int(v)
    elif isinstance(v, str) and INT_TEXT.match(v):
        n = int(v.strip())
    else:
        return None
    lim = 2 ** (bits - 1)
    return n if -lim <= n < lim else None


def as_text(v):
    return v if isinstance(v, str) else None


def as_date(v):
    if not isinstance(v, str) or not DATE_TEXT.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def decode(body):
    try:
        value = json.loads(body)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, list) else None


def paged_records(pages, per_page=100):
    """pages: iterable of (fetch_id, endpoint, page, fetched_at, body)."""
    distinct = {}
    for fetch_id, endpoint, page, fetched_at, body in pages:
        distinct[(fetch_id, page)] = (endpoint, fetched_at, body)
    fetches = {}
    for (fetch_id, page), v in distinct.items():
        fetches.setdefault(fetch_id, {})[page] = v
    out, summary = [], {}
    for fetch_id, by_page in fetches.items():
        decoded = {p: decode(v[2]) for p, v in by_page.items()}
        ends = [p for p, arr in decoded.items() if arr is not None and len(arr) < per_page]
        end = min(ends) if ends else None
        kept = [p for p in sorted(by_page) if end is None or p <= end]
        failed = any(decoded[p] is None for p in kept)
        endpoint = next(iter(by_page.values()))[0]
        summary[fetch_id] = dict(endpoint=endpoint, pages_landed=len(by_page), end_page=end,
                                 pages_dropped=len(by_page) - len(kept), failed=failed,
                                 records=None if failed else sum(len(decoded[p]) for p in kept))
        if failed:
            continue
        for p in kept:
            for i, element in enumerate(decoded[p], start=1):
                out.append((fetch_id, by_page[p][0], p, by_page[p][1], i, element))
    return out, summary


def check_post(endpoint, body):
    """(valid, typed fields) under the posting model."""
    try:
        obj = json.loads(body)
    except ValueError:
        obj = None
    if endpoint == "teams":
        spec = [("id", lambda v: as_int(v)), ("name", as_text), ("city", as_text),
                ("primary_color", as_text)]
    else:
        spec = [("game_date", as_date), ("home_team_id", lambda v: as_int(v)),
                ("home_team_score", lambda v: as_int(v, 32)),
                ("away_team_id", lambda v: as_int(v)),
                ("away_team_score", lambda v: as_int(v, 32))]
    if not isinstance(obj, dict):
        return False, {name: None for name, _ in spec}
    values, valid = {}, True
    for name, reader in spec:
        raw = obj.get(name, MISSING)
        value = None if raw is MISSING or raw is None else reader(raw)
        values[name] = value
        valid = valid and value is not None
    return valid, values


INSTANT_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
                          r"(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def as_instant(v):
    if not isinstance(v, str) or not INSTANT_TEXT.match(v):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def load_rules(endpoint, element, team_ids):
    """Typed row when a fetched record passes the load rules, else None."""
    if not isinstance(element, dict):
        return None
    if endpoint == "teams":
        names = ["id", "name", "city", "primary_color"]
    else:
        names = ["id", "game_date", "home_team_id", "away_team_id", "home_team_score",
                 "away_team_score"]
    if any(n not in element for n in names):
        return None
    e = element
    if endpoint == "teams":
        row = (as_int(e["id"]), as_text(e["name"]), as_text(e["city"]),
               None if e["primary_color"] is None else as_text(e["primary_color"]))
        ok = (row[0] is not None and row[1] is not None and len(row[1]) <= 100
              and row[2] is not None and len(row[2]) <= 100
              and (e["primary_color"] is None or (row[3] is not None and len(row[3]) <= 50)))
        return row if ok else None
    vals = [as_int(e["id"]), as_date(e["game_date"])]
    for n, bits in (("home_team_id", 64), ("away_team_id", 64), ("home_team_score", 32),
                    ("away_team_score", 32)):
        raw = e[n]
        v = None if raw is None else as_int(raw, bits)
        if raw is not None and v is None:
            return None
        vals.append(v)
    if vals[0] is None or vals[1] is None:
        return None
    if any(t is not None and t not in team_ids for t in (vals[2], vals[3])):
        return None
    return tuple(vals)
