"""Plain-Python versions of the export-line rules, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

HEADER = [
    "imsi", "callEventStartTimeStamp", "callEventDuration", "dataVolumeIncoming",
    "dataVolumeOutgoing", "chargeAmount", "callingNumber", "locationArea", "cellId",
]


def parse_ts(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?", s):
        return None
    try:
        base = dt.datetime.strptime(s[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if len(s) > 19:
        base = base.replace(microsecond=int((s[20:] + "000000")[:6]))
    return base


def parse_int(s):
    if not re.fullmatch(r"[+-]?\d+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def parse_dec(s):
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", s):
        return None
    return Decimal(s).quantize(Decimal("0.0001"))


PARSERS = [str, parse_ts, parse_int, parse_int, parse_int, parse_dec, str, str, str]


def split(line):
    """Fields between '^' outside double quotes; quotes go, a doubled one inside stays once."""
    fields, inside, i = [""], False, 0
    while i < len(line):
        if line[i] == '"':
            if inside and line[i + 1 : i + 2] == '"':
                fields[-1] += '"'
                i += 1
            else:
                inside = not inside
        elif line[i] == "^" and not inside:
            fields.append("")
        else:
            fields[-1] += line[i]
        i += 1
    return fields


def data_lines(pdf):
    """(file_name, line_no, line, text) of every line but each file's first."""
    out = []
    for fname, g in pdf.groupby("file_name"):
        g = g.sort_values("line_no")
        for line_no, line in list(zip(g.line_no, g.line))[1:]:
            text = line[:-1] if line.endswith("\r") else line
            out.append((fname, int(line_no), line, text))
    return out


def scan(pdf):
    rows = []
    for _, _, _, text in data_lines(pdf):
        if text == "":
            continue
        f = split(text)
        rows.append(tuple(
            None if i >= len(f) or f[i] == "" else p(f[i]) for i, p in enumerate(PARSERS)
        ))
    return rows


def reasons(pdf):
    out = []
    for fname, line_no, line, text in data_lines(pdf):
        if text == "":
            out.append((fname, line_no, line, "empty"))
            continue
        f = split(text)
        if len(f) != 9:
            out.append((fname, line_no, line, "field_count"))
        elif any(v != "" and p(v) is None for v, p in zip(f, PARSERS)):
            out.append((fname, line_no, line, "bad_value"))
    return out


CHANGE_FIELDS = ["tariff_plan", "status", "msisdn", "imsi", "monthly_fee"]


def _ordered_changes(changes):
    seen, out = set(), []
    for r in changes:
        if r["change_id"] not in seen:
            seen.add(r["change_id"])
            out.append(r)
    return sorted(out, key=lambda r: (r["account_id"], r["changed_at"], r["change_id"]))


def upsert(accounts, changes):
    """Replay changes one by one over a dict of accounts; returns (state, quarantined ids)."""
    state = {a["account_id"]: dict(a) for a in accounts}
    quarantined = []
    for r in _ordered_changes(changes):
        a = r["account_id"]
        if r["op"] in ("U", "I") and a in state:
            for f in CHANGE_FIELDS:
                if r[f] is not None:
                    state[a][f] = r[f]
            state[a]["updated_at"] = r["changed_at"]
        elif r["op"] == "I":
            row = {k: None for k in next(iter(state.values()))}
            row.update({f: r[f] for f in CHANGE_FIELDS})
            row["account_id"], row["updated_at"] = a, r["changed_at"]
            state[a] = row
        elif r["op"] == "U":
            quarantined.append(r["change_id"])
        elif r["op"] == "D":
            state.pop(a, None)
    return state, quarantined


def history(accounts, changes):
    """Plan/status versions: (account_id, valid_from, valid_to, plan, status, is_current)."""
    from itertools import groupby

    out = []
    base = {a["account_id"]: a for a in accounts}
    by_account = {k: list(g) for k, g in groupby(_ordered_changes(changes), key=lambda r: r["account_id"])}
    for a in set(base) | set(by_account):
        versions = []
        is_open, plan, status = False, None, None
        if a in base:
            is_open, plan, status = True, base[a]["tariff_plan"], base[a]["status"]
            versions.append([base[a]["updated_at"], None, plan, status])
        for t, group in groupby(by_account.get(a, []), key=lambda r: r["changed_at"]):
            prev = (is_open, plan, status)
            for r in group:
                if r["op"] in ("U", "I") and is_open:
                    plan = r["tariff_plan"] if r["tariff_plan"] is not None else plan
                    status = r["status"] if r["status"] is not None else status
                elif r["op"] == "I":
                    is_open, plan, status = True, r["tariff_plan"], r["status"]
                elif r["op"] == "D":
                    is_open = False
            moved = (plan, status) != prev[1:]
            if prev[0] and (not is_open or moved):
                versions[-1][1] = t
            if is_open and (not prev[0] or moved):
                versions.append([t, None, plan, status])
        out += [(a, f, to, p, s, to is None) for f, to, p, s in versions]
    return out
