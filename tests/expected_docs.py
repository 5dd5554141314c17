"""A plain-Python statement of the document rules, used as an independent check.

It reads the Parquet tables with pyarrow and applies ``json.loads`` row by
row, sharing no code with the Spark implementation.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

RULES = [
    ("Asian", "Asian/Asian American"),
    ("Black or African American", "Black/African American"),
    ("Caucasian or White", "Caucasian/White"),
    ("Hispanic", "Latino/Latina/Latinx"),
    ("Native American", "Native American/First Nations/Alaska Native"),
]
INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
I64 = (-(2 ** 63), 2 ** 63 - 1)


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and I64[0] <= v <= I64[1]


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def load(payload):
    if payload is None:
        return None
    try:
        d = json.loads(payload)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def relabel(name: str) -> str:
    for a, b in RULES:
        name = name.replace(a, b)
    return name


def latest(resp_rows: list[dict]) -> dict[str, dict]:
    def key(r):
        return (-r["fetched_at"].timestamp(), r["status"] if r["status"] is not None else 1 << 40,
                (r["payload"] is None, r["payload"] or ""), (r["error"] is None, r["error"] or ""))
    out = {}
    for r in sorted(resp_rows, key=key):
        out.setdefault(r["path"], r)
    return out


def usable(r) -> dict | None:
    d = load(r["payload"])
    if r["status"] == 200 and d is not None and is_int(d.get("vanId")):
        return d
    return None


def names(items, field):
    if not isinstance(items, list):
        return []
    out = []
    for x in items:
        if isinstance(x, dict):
            n = as_text(x.get(field))
            if n is not None:
                out.append(n)
    return out


def code_of(v):
    t = as_text(v)
    if t is None or not INT_TEXT.match(t):
        return None
    n = int(t.strip())
    return n if I64[0] <= n <= I64[1] else None


def entries(cf, field_id):
    return [e for e in cf if isinstance(e, dict) and is_int(e.get("customFieldId"))
            and e["customFieldId"] == field_id]


def options_of(e):
    c = e.get("customField")
    if not isinstance(c, dict):
        return None
    o = c.get("availableValues")
    return o if isinstance(o, list) else None


def decode(cf, field_id):
    if not isinstance(cf, list):
        return None
    es = entries(cf, field_id)
    if not es:
        return None
    hits = []
    for e in es:
        code, opts = code_of(e.get("assignedValue")), options_of(e)
        if code is None or opts is None:
            return None
        for o in opts:
            if isinstance(o, dict) and is_int(o.get("id")) and o["id"] == code:
                hits.append(as_text(o.get("name")))
    return hits[-1] if hits else None


def raw(cf, field_id):
    if not isinstance(cf, list):
        return None
    es = entries(cf, field_id)
    return as_text(es[0].get("assignedValue")) if es else None


def flatten(d, date_text):
    cf = d.get("customFields")
    dob = as_text(d.get("dateOfBirth"))
    return {
        "vanid": d["vanId"],
        "dob": dob[:10] if dob is not None else None,
        "race": ",".join(relabel(n) for n in names(d.get("selfReportedRaces"), "reportedRaceName")),
        "gender": ",".join(names(d.get("selfReportedGenders"), "reportedGenderName")),
        "class": decode(cf, 19), "hub": decode(cf, 12), "hub_role": decode(cf, 7),
        "secondary_hub_role": decode(cf, 8), "active": raw(cf, 6),
        "date_updated": date_text, "other_hub_role": decode(cf, 9),
    }


HISTORY = ["vanid", "dob", "race", "gender", "class", "hub", "hub_role",
           "secondary_hub_role", "active", "date_updated", "other_hub_role"]


def flatten_profiles(tables_dir: str, date_text: str = "01/01/2027") -> list[tuple]:
    out = []
    for path, r in latest(rows(tables_dir, "api_responses")).items():
        d = usable(r)
        if d is not None:
            f = flatten(d, date_text)
            out.append((path, *[f[c] for c in HISTORY]))
    return out
