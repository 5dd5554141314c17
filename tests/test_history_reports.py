"""Hub transfers against a plain-Python statement of the rule."""

import datetime as dt
from collections import defaultdict

from resync.operators import history as hist
from resync.sources.tables import HISTORY_COLUMNS, PROFILE_HISTORY, PROFILE_VALUE_COLUMNS


def row(vanid, stamp, hub, dob=None, role=None):
    values = dict.fromkeys(HISTORY_COLUMNS)
    values.update(vanid=vanid, date_updated=stamp, hub=hub, dob=dob, hub_role=role)
    return tuple(values[c] for c in HISTORY_COLUMNS)


def parse_stamp(s):
    try:
        if s and len(s) == 10 and s[2] == "/" and s[5] == "/":
            return dt.datetime.strptime(s, "%m/%d/%Y").date()
    except ValueError:
        pass
    return None


def expected_transfers(rows):
    idx = {c: HISTORY_COLUMNS.index(c) for c in HISTORY_COLUMNS}
    per_day = defaultdict(list)
    for r in rows:
        day = parse_stamp(r[idx["date_updated"]])
        if day is not None:
            per_day[(r[idx["vanid"]], day)].append(r)

    def profile_key(r):
        # Greatest profile in binary order, NULL lowest.
        return tuple((r[idx[c]] is not None, r[idx[c]] or "") for c in PROFILE_VALUE_COLUMNS)

    kept = defaultdict(list)
    for (vanid, day), rs in per_day.items():
        kept[vanid].append((day, max(rs, key=profile_key)[idx["hub"]]))
    moves = defaultdict(list)
    for vanid, days in kept.items():
        days.sort()
        for (_, before), (day, after) in zip(days, days[1:]):
            if before != after:
                moves[(before, after)].append((vanid, day))
    return {pair: (len(m), len({v for v, _ in m}), min(d for _, d in m), max(d for _, d in m))
            for pair, m in moves.items()}


# Made-up history: same-day rows, unreadable stamps, gaining and losing a hub, a contact with many syncs.
ROWS = [
    row(1, "01/01/2001", "North"), row(1, "02/01/2001", "South"), row(1, "03/01/2001", "North"),
    row(2, "01/01/2001", None), row(2, "02/01/2001", "North"), row(2, "02/01/2001", "East"),
    row(3, "01/01/2001", "South"), row(3, "N/A", "West"), row(3, "02/30/2001", "West"),
    row(3, "04/01/2001", None),
    row(4, "01/01/2001", "North", dob="1980-01-01"), row(4, "01/01/2001", "West", dob=None),
    row(4, "05/01/2001", "West"),
    row(5, "01/01/2001", "North"), row(5, "01/01/2001", "North"),
    row(6, "06/01/2001", "north"), row(6, "07/01/2001", "North"),
] + [row(7, (dt.date(2002, 1, 1) + dt.timedelta(days=i)).strftime("%m/%d/%Y"), ("North", "South")[i % 2])
     for i in range(200)]


def test_hub_transfers_match_brute_force(spark):
    got = {(r.from_hub, r.to_hub): (r.moves, r.contacts, r.first_move, r.last_move)
           for r in hist.hub_transfers(spark.createDataFrame(ROWS, PROFILE_HISTORY)).collect()}
    want = expected_transfers(ROWS)
    assert got == want
    assert ("South", None) in got and (None, "North") in got and ("north", "North") in got
    assert ("North", "West") in got and (None, "East") not in got
