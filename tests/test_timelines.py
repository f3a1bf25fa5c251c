"""Lead histories, viewers' identities and hosts' clashes against brute force, on rows made up for the test."""

import json
import random
from datetime import datetime, timedelta

from funnelkit.operators.components import components
from funnelkit.operators.deliveries import triage
from funnelkit.operators.lead_history import status_events, status_history
from funnelkit.operators.meetings import double_bookings, host_meetings
from funnelkit.operators.timelines import neighbour, running_total
from funnelkit.operators.viewers import viewer_identities
from tests.conftest import rows_of

T0 = datetime(2025, 3, 1, 22, 0, 0)


def test_totals_and_neighbours_pass_from_day_to_day(spark):
    rng = random.Random(3)
    rows = [(key, T0 + timedelta(hours=h), rng.randrange(-3, 4)) for key in "abc" for h in rng.sample(range(400), 60)]
    frame = spark.createDataFrame(rows, "k string, at timestamp, x long")
    want = []
    for key in "abc":
        mine = sorted(r for r in rows if r[0] == key)
        for i, row in enumerate(mine):
            want.append((*row, sum(r[2] for r in mine[:i + 1]), mine[i - 1][2] if i else None, mine[i + 1][2] if i + 1 < len(mine) else None))
    got = neighbour(neighbour(running_total(frame, "k", "at", "x", "total"), "k", "at", "x", "before"), "k", "at", "x", "next", after=True)
    assert rows_of(got.select("k", "at", "x", "total", "before", "next")) == rows_of(want)


def _lead_event(lead, status, at, kind="lead"):
    return json.dumps({"event": {"object_type": kind, "lead_id": lead, "date_created": at, "data": {"id": lead, "status_label": status}}})


def test_lead_statuses_in_order_of_their_own_times(spark):
    at = lambda minutes: (T0 + timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%SZ")
    bodies = [
        _lead_event("L1", "New", at(0)), _lead_event("L1", "Won", at(300)), _lead_event("L1", "New", at(10)),  # late, and again
        _lead_event("L1", "New", at(0)), _lead_event("L1", "Lost", at(150)), _lead_event("L1", "New", at(400)),
        _lead_event("L2", "a", at(5)), _lead_event("L2", "b", at(5)), _lead_event("L2", "b ", at(6)),
        _lead_event("L3", "New", "yesterday"), _lead_event("L4", 7, at(1)), _lead_event("L5", "New", at(1), kind="note"), "{broken", None,
    ]
    received = T0 + timedelta(days=9)
    deliveries = spark.createDataFrame([(i, "crm", received, {}, body, False) for i, body in enumerate(bodies)],
                                       "delivery_id long, endpoint string, received_at timestamp, headers map<string,string>, body string, is_base64 boolean")
    got = status_history(status_events(triage(deliveries, b"", b"", check_signatures=False)))
    when = lambda minutes: T0 + timedelta(minutes=minutes)
    assert rows_of(got) == rows_of([
        ("L1", "New", when(0), when(150)), ("L1", "Lost", when(150), when(300)), ("L1", "Won", when(300), when(400)), ("L1", "New", when(400), None),
        ("L2", "b", when(5), when(6)), ("L2", "b ", when(6), None), ("L3", "New", received, None)])


def _view(visitor, email=None):
    fields = {} if email is None else {"fields": {"email": email}}
    return json.dumps({"visitor_key": visitor, "conversion_data": fields})


def _people(views):
    """Each visitor's least key, number of keys and number of addresses, by joining sets until none overlap."""
    people = []
    for visitor, email in views:
        mine = {("v", visitor)} | ({("e", email.lower())} if email else set())
        people, touched = [p for p in people if not p & mine], [p for p in people if p & mine]
        people.append(mine.union(*touched))
    rows = set()
    for person in people:
        keys = {name for kind, name in person if kind == "v"}
        rows |= {(key, min(keys), len(keys), len(person) - len(keys)) for key in keys}
    return rows


def test_visitors_linked_by_addresses(spark):
    rng = random.Random(5)
    views = [(f"v{rng.randrange(300)}", rng.choice([None, "", f"M{rng.randrange(200)}@x.example", f"m{rng.randrange(200)}@x.example"])) for _ in range(500)]
    views += [(f"chain{i + j}", f"chain{i}@x.example") for i in range(40) for j in (0, 1)]
    bodies = [_view(*view) for view in views] + [_view(None, "a@x.example"), _view(5, "a@x.example"), "[]", None, '{"visitor_key": ""}']
    events = spark.createDataFrame([("m", T0, body) for body in bodies], "media_id string, pulled_at timestamp, event string")
    got = viewer_identities(events)
    assert rows_of(got) == rows_of(_people([*views, ("", None)]))
    assert viewer_identities(events.limit(0)).count() == 0


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 140)}


def _booking(booking, starts, ends, hosts, event=None, status="active"):
    at = lambda t: None if t is None else (T0 + timedelta(minutes=t)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return json.dumps({"payload": {"uri": f"https://api.example/invitees/{booking}", "status": status, "scheduled_event": {
        "uri": event, "start_time": at(starts), "end_time": at(ends), "event_memberships": [{"user_email": h} for h in hosts]}}})


def test_hosts_clash_only_while_meetings_overlap(spark):
    docs = [
        _booking("b1", 0, 60, ["ann"]), _booking("b2", 60, 90, ["ann"]),  # back to back
        _booking("b3", 30, 45, ["ann", "bob", None, 7]), _booking("b4", 40, 200, ["ann"]),  # over midnight
        _booking("b5", 300, 330, ["ann"], "e1"), _booking("b6", 300, 330, ["ann"], "e1"),  # one meeting, two invitees
        _booking("b7", 300, 310, ["bob"], "e1"), _booking("b8", 300, 330, ["bob"], status="canceled"),
        _booking("b9", 20, 20, ["bob"]), _booking("b10", None, 50, ["bob"]), _booking("b11", 0, 500, ["bob"]), _booking("b11", 600, 700, ["bob"]), "[]",
    ]
    files = spark.createDataFrame([(f"f{i:02}", T0 + timedelta(days=i), body) for i, body in enumerate(docs)],
                                  "source_file string, landed_at timestamp, body string")
    when = lambda minutes: T0 + timedelta(minutes=minutes)
    assert rows_of(double_bookings(host_meetings(files))) == rows_of([("ann", when(30), when(90), 4, 3)])
