"""A deliberately simple, row-by-row reading of the export lines with
Python's csv module, used as an independent check of the Spark parser."""

from __future__ import annotations

import csv
import datetime
import re

import duckdb

HOURS = [f"h{h:02d}" for h in range(5, 24)]
MISSING = {"", "NA", "N/A", "NULL"}
WORDS = {"승차": "board", "하차": "alight"}


def _fields(text: str) -> list[str]:
    return [f.strip() for f in next(csv.reader([text], skipinitialspace=True))]


def _whole(v: str) -> bool:
    return re.fullmatch(r"[+-]?[0-9]+", v) is not None


def _iso_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return datetime.date.fromisoformat(v)
    except ValueError:
        return None


def load(folder: str):
    con = duckdb.connect()
    lines = con.execute(
        f"SELECT file_name, line_no, line_text FROM read_parquet('{folder}/export_lines.parquet') ORDER BY 1, 2"
    ).fetchall()
    manifest = con.execute(
        f"SELECT DISTINCT file_name, ordinal, source_col, target_col FROM read_parquet('{folder}/export_column_maps.parquet')"
    ).fetchall()
    return lines, manifest


def parse(folder: str):
    """(rows, rejected, report) computed line by line."""
    lines, manifest = load(folder)
    by_file: dict[str, list] = {}
    for f, n, t in lines:
        by_file.setdefault(f, []).append((n, t))
    maps: dict[str, list] = {}
    for f, _, s, t in manifest:
        maps.setdefault(f, []).append((s, t))
    rows, rejected, report = [], [], []
    for f in sorted(maps):
        got = by_file.get(f)
        if not got:
            report.append((f, "missing", 0, 0, 0))
            continue
        header = None
        data = []
        for n, t in got:
            if n == 1:
                header = _fields(t.lstrip("﻿"))
            elif t.strip():
                data.append((n, t))
        pos = {tgt: header.index(src) for src, tgt in maps[f]}
        loaded = bad = 0
        for n, t in data:
            fs = _fields(t)
            val = {tgt: (fs[p] if p < len(fs) else None) for tgt, p in pos.items()}
            reason = None
            if len(fs) != len(header):
                reason = "field_count"
            elif (
                _iso_date(val.get("service_date")) is None
                or val.get("station_id") is None
                or not _whole(val["station_id"])
            ):
                reason = "bad_key"
            elif any(
                h in val and val[h] not in MISSING and val[h] is not None and not _whole(val[h].replace(",", ""))
                for h in HOURS
            ):
                reason = "bad_count"
            elif val.get("direction") not in WORDS:
                reason = "bad_direction"
            if reason:
                bad += 1
                rejected.append((f, n, t, reason))
                continue
            loaded += 1
            d = _iso_date(val["service_date"])
            rows.append(
                (f, n, d.year, d.isoformat(), val.get("line"), int(val["station_id"]), val.get("station_name"),
                 WORDS[val["direction"]])
                + tuple(
                    None if (val.get(h) is None or val[h] in MISSING) else int(val[h].replace(",", "")) for h in HOURS
                )
            )
        report.append((f, "loaded", len(data), loaded, bad))
    return rows, rejected, report
