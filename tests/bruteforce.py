"""Plain-Python versions of the text, archive and JSON jobs, row by row.

They read the tables with PyArrow and share no code with the library; tests compare
the Spark jobs with them.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import re
import zipfile

import pyarrow.parquet as pq

BLANKS = "".join(chr(i) for i in range(33))
INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
OBS = ["sid", "date", "qn_3", "fx", "fm", "qn_4", "rsk", "rskf", "sdk", "shk_tag", "nm", "vpm", "pm",
       "tmk", "upm", "txk", "tnk", "tgk"]
LAYOUT = [("sid", 0, 5, "int"), ("von", 6, 14, "date"), ("bis", 15, 23, "date"), ("height", 24, 38, "int"),
          ("lat", 39, 50, "double"), ("lon", 51, 60, "double"), ("wsname", 61, 101, "str"), ("state", 102, 200, "str")]
STATION = [c for c, *_ in LAYOUT]


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_int(t):
    t = t.strip(BLANKS)
    if not INT_RE.match(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def to_double(t):
    t = t.strip(BLANKS)
    return float(t) if DEC_RE.match(t) else None


def to_date(t):
    t = t.strip(BLANKS)
    if not re.match(r"^[0-9]{8}$", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[4:6]), int(t[6:]))
    except ValueError:
        return None


def unmark(v):
    return None if v is None or v == -999 else v


# ---- catalogue text ---------------------------------------------------------------

def catalog_text(folder):
    return [(r["line_no"], r["raw"].decode("iso-8859-1")) for r in table(folder, "station_lines")]


def parse_catalog(text):
    if text.strip(BLANKS) == "":
        return None, "blank"
    if len(text) < 103:
        return None, "short_line"
    out = []
    for name, s, e, kind in LAYOUT:
        piece = text[s:e].strip(BLANKS)
        v = {"int": to_int, "double": to_double, "date": to_date}.get(kind, lambda x: x)(piece)
        if v is None:
            return None, f"bad_{name}"
        out.append(v)
    return tuple(out), None


def release_rows(folder):
    rows = []
    for n, text in catalog_text(folder):
        if "Stations_id" in text or "-----------" in text:
            continue
        r, _ = parse_catalog(text)
        if r is not None:
            rows.append((n, *r))
    return rows


def current(rows, tie):
    """Per sid, row with latest bis, then latest von, then smallest ``tie`` column."""
    best = {}
    i = STATION.index(tie)
    for r in rows:
        k = (r[2], r[1], _neg(r[i]))
        if r[0] not in best or k > best[r[0]][0]:
            best[r[0]] = (k, r)
    return {s: r for s, (_, r) in best.items()}


class _neg:
    def __init__(self, v):
        self.v = v

    def __lt__(self, o):
        return self.v > o.v

    def __gt__(self, o):
        return self.v < o.v

    def __eq__(self, o):
        return self.v == o.v


def catalog_rows(folder):
    return [tuple(r[c] for c in STATION) for r in table(folder, "station_catalog")]


def release_diff(folder):
    old, new = {}, {}
    for r in catalog_rows(folder):
        old.setdefault(r[0], set()).add(r)
    for r in release_rows(folder):
        new.setdefault(r[1], set()).add(r[1:])
    out = []
    for sid in set(old) | set(new):
        if sid not in old:
            out.append((sid, "added", ()))
        elif sid not in new:
            out.append((sid, "withdrawn", ()))
        elif old[sid] != new[sid]:
            fields = sorted(c for i, c in enumerate(STATION) if i > 0
                            and {r[i] for r in old[sid]} != {r[i] for r in new[sid]})
            out.append((sid, "changed", tuple(fields)))
        else:
            out.append((sid, "same", ()))
    return out


def upsert_catalog(folder):
    rel = {}
    for r in release_rows(folder):
        if r[1] not in rel or r[0] > rel[r[1]][0]:
            rel[r[1]] = r
    kept = [r for r in catalog_rows(folder) if r[0] not in rel]
    return kept + [r[1:] for r in rel.values()]


def scd(folder, d1=dt.date(2025, 12, 31), d2=dt.date(2026, 12, 31)):
    a = current(catalog_rows(folder), "wsname")
    b = current([r[1:] for r in release_rows(folder)], "wsname")
    out = []
    for sid in set(a) | set(b):
        ra, rb = a.get(sid), b.get(sid)
        if ra and rb and ra == rb:
            out.append((sid, d1, *ra[1:], None, True))
        else:
            if ra:
                out.append((sid, d1, *ra[1:], d2, False))
            if rb:
                out.append((sid, d2, *rb[1:], None, True))
    return out


# ---- archives ---------------------------------------------------------------------

def scan(folder):
    """(path, member, line_no, text) lines and {path: problem} for every archive."""
    lines, status = [], {}
    for r in table(folder, "archives"):
        try:
            z = zipfile.ZipFile(io.BytesIO(r["content"]))
            members = [(i.filename, z.read(i)) for i in z.infolist()
                       if not i.is_dir() and "/" not in i.filename and i.filename.startswith("produkt_klima_tag_")]
        except Exception:
            status[r["path"]] = "not_zip"
            continue
        if not members:
            status[r["path"]] = "no_data_member"
            continue
        status[r["path"]] = None
        for name, data in members:
            parts = re.split(rb"\r\n|\r|\n", data)
            if parts and parts[-1] == b"":
                parts.pop()
            for n, b in enumerate(parts, 1):
                lines.append((r["path"], name, n, b.decode("iso-8859-1")))
    return lines, status


def parse_obs(text):
    if text.strip(BLANKS) == "":
        return None, "blank"
    f = text.split(";")
    if len(f) < 18:
        return None, "too_few_fields"
    sid, date = to_int(f[0]), to_date(f[1])
    if sid is None:
        return None, "bad_sid"
    if date is None:
        return None, "bad_date"
    vals = [sid, date]
    for i, c in enumerate(OBS[2:], start=2):
        v = to_int(f[i]) if c in ("qn_3", "qn_4") else to_double(f[i])
        vals.append(unmark(v))
    return tuple(vals), None


def archive_rows(folder):
    lines, _ = scan(folder)
    out = []
    for path, member, n, text in lines:
        if "STATIONS_ID;" in text:
            continue
        r, _ = parse_obs(text)
        if r is not None:
            out.append((path, member, n, *r))
    return out


def problems(folder):
    lines, status = scan(folder)
    out = [(p, None, None, s, None) for p, s in status.items() if s]
    for path, member, n, text in lines:
        if "STATIONS_ID;" in text:
            continue
        _, why = parse_obs(text)
        if why:
            out.append((path, member, n, why, text))
    return out


def delivered_last(folder):
    """(sid, date) -> ((arrival, path, member, line), row) of the line delivered last."""
    mtime = {r["path"]: r["modificationTime"] for r in table(folder, "archives")}
    latest = {}
    for r in archive_rows(folder):
        key = (r[3], r[4])
        order = (mtime[r[0]], r[0], r[1], r[2])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, r[3:])
    return latest


def revisions(folder):
    stored = {}
    for r in table(folder, "obs_history"):
        stored.setdefault((r["sid"], r["date"]), set()).add(tuple(unmark(r[c]) for c in OBS[2:]))
    out = []
    for key, (order, row) in delivered_last(folder).items():
        rows, change, measures = stored.get(key), "revised", ()
        if not rows:
            change = "new"
        elif row[2:] in rows:
            change = "same"
        else:
            measures = tuple(sorted(c for i, c in enumerate(OBS[2:]) if row[2 + i] not in {r[i] for r in rows}))
        out.append((*key, change, measures, order[1]))
    return out


def overview(folder):
    """The station report of a refreshed store."""
    values, last = {}, {}
    for r in upsert_observations(folder):
        last[r[0]] = max(last.get(r[0], r[1]), r[1])
        if unmark(r[OBS.index("tmk")]) is not None:
            values.setdefault(r[0], []).append(r[OBS.index("tmk")])
    best = {}
    for r in upsert_catalog(folder):
        name, state = r[6].strip(BLANKS), r[7].strip(BLANKS)
        key = (-r[2].toordinal(), -r[1].toordinal(), name, state)
        if r[0] not in best or key < best[r[0]]:
            best[r[0]] = key
    out = []
    for sid, (_, _, name, state) in best.items():
        x = values.get(sid, [])
        n, m = len(x), sum(x) / len(x) if x else None
        m2, m3, m4 = (sum((v - m) ** k for v in x) for k in (2, 3, 4)) if x else (0, 0, 0)
        out.append((sid, name, state, last.get(sid), m, m2 / (n - 1) if n > 1 else None,
                    n ** 0.5 * m3 / m2 ** 1.5 if m2 else None, n * m4 / m2 ** 2 - 3 if m2 else None, n))
    return out


def upsert_observations(folder):
    latest = delivered_last(folder)
    hist = [tuple(r[c] for c in OBS) for r in table(folder, "obs_history") if (r["sid"], r["date"]) not in latest]
    return hist + [v for _, v in latest.values()]


def redelivery(folder):
    held, expected = {}, {}
    for r in table(folder, "obs_history"):
        held.setdefault(r["sid"], set()).add(r["date"].toordinal())
    for r in archive_rows(folder):
        held.setdefault(r[3], set()).add(r[4].toordinal())
    rows = [r[1:] for r in release_rows(folder)]
    for sid, von, bis, *_ in rows:
        expected.setdefault(sid, set()).update(range(von.toordinal(), bis.toordinal() + 1))
    names, out = current(rows, "wsname"), []
    for sid, days in expected.items():
        missing = sorted(days - held.get(sid, set()))
        starts = [i for i, d in enumerate(missing) if i == 0 or d > missing[i - 1] + 1]
        for a, b in zip(starts, [*starts[1:], len(missing)]):
            out.append((sid, dt.date.fromordinal(missing[a]), dt.date.fromordinal(missing[b - 1]), b - a, names[sid][6]))
    return out


def soil_water(folder):
    days = {}
    for r in table(folder, "obs_history"):
        for c in ("tmk", "upm", "rsk"):
            v = unmark(r[c])
            if v is not None and v == v and not (c == "rsk" and v < 0):
                days.setdefault((r["sid"], r["date"]), {}).setdefault(c, []).append(v)
    deficit, years = {}, {}
    for (sid, date), values in sorted(days.items()):
        if len(values) == 3:
            t, u, r = (sum(values[c]) / len(values[c]) for c in ("tmk", "upm", "rsk"))
            d = deficit[sid] = min(100.0, max(0.0, deficit.get(sid, 0.0) + 0.000036 * (25 + t) ** 2 * (100 - u) - r))
            years.setdefault((sid, date.year), []).append((date, d))
    return [(*key, len(v), max(d for _, d in v), next(t for t, d in v if d >= max(d for _, d in v) - 1e-6), sum(d >= 50 for _, d in v), v[-1][1])
            for key, v in years.items()]


# ---- configuration ----------------------------------------------------------------

def config_elements(folder):
    out = []
    for r in sorted(table(folder, "job_config"), key=lambda r: r["path"]):
        for pos, e in enumerate(json.loads(r["text"])):
            out.append((r["path"], pos, e))
    return out
