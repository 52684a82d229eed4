"""A small made-up sales mart with the odd rows the jobs must handle.

Every row below is invented for the tests.  The cases: an exact repeated line, an orphan
line, an invoice without lines, a header voided by a later load, a credit note, an outlet
in an unknown area, a closed outlet, a null buyer, unknown and null products, a null line
amount, and invoices exactly on both period bounds.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.sources.schemas import INVOICE_LINES, INVOICES, OUTLET_CHANGES, OUTLETS, PRODUCTS, SALES_AREAS
from shelfwise.sources.tables import SourceTables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


AREAS = [
    (1, "EA-001", "North Hill", "Z1", 13.7, 100.5, True),
    (2, "EA-002", "River Side", None, 14.0, 101.0, True),
    (3, "EA-003", "Old Town", "Z1", 15.0, 102.0, False),
]

PRODUCTS_ROWS = [
    (pid, f"SKU{pid}", f"Product {pid}", "BrandA" if pid < 40 else None, "water" if pid == 50 else "snack",
     "600 ml", Decimal("10.00"), d("2024-01-01"), "active")
    for pid in (20, 30, 40, 50, 60)
]

OUTLETS_ROWS = [
    (1, "C1", "Shop One", 1, "Modern Trade", 13.70, 100.50, d("2020-01-01"), "active", ts("2026-06-30 00:00:00")),
    (2, "C2", " shop  two ", 1, "modern  trade", 13.71, 100.51, d("2020-01-01"), "active", ts("2026-06-30 00:00:00")),
    (3, "C3", "Shop Three", 1, None, 13.72, 100.52, d("2020-01-01"), "active", ts("2026-06-30 00:00:00")),
    (4, "C4", "Shop Four", 1, "online", 0.0, 0.0, d("2020-01-01"), "active", ts("2026-06-30 00:00:00")),
    (5, "C5", "Shop Five", 2, "online", None, None, d("2020-01-01"), "active", ts("2026-06-30 00:00:00")),
    (6, "C6", "Shop Six", 99, "online", 13.8, 100.6, d("2020-01-01"), "active", ts("2026-06-30 00:00:00")),
    (7, "C7", "Shop Seven", 1, "online", 13.73, 100.53, d("2020-01-01"), "closed", ts("2026-06-30 00:00:00")),
]


def inv(iid, outlet, doc, status, when, loaded, total=None, rep="R1"):
    return (iid, f"{doc}{iid}", outlet, rep, doc, status, ts(when), None if total is None else Decimal(total), None,
            ts(loaded), f"g{iid}-{status}-{loaded}")


INVOICES_ROWS = [
    inv(100, 1, "INV", "posted", "2025-01-10 09:00:00", "2025-01-11 01:00:00", "30.00"),
    inv(101, 1, "INV", "posted", "2025-02-10 09:00:00", "2025-02-11 01:00:00"),
    inv(102, 2, "INV", "posted", "2025-03-01 09:00:00", "2025-03-02 01:00:00"),
    inv(103, 3, "INV", "posted", "2025-03-05 09:00:00", "2025-03-06 01:00:00"),
    inv(104, 5, "INV", "posted", "2025-04-01 09:00:00", "2025-04-02 01:00:00"),
    inv(105, 2, "INV", "posted", "2025-05-01 09:00:00", "2025-05-02 01:00:00"),
    inv(106, 2, "INV", "posted", "2025-06-01 09:00:00", "2025-06-02 01:00:00"),
    inv(106, 2, "INV", "void", "2025-06-01 09:00:00", "2025-06-20 01:00:00"),
    inv(107, 1, "CN", "posted", "2025-06-05 09:00:00", "2025-06-06 01:00:00", "-10.00"),
    inv(108, 6, "INV", "posted", "2025-06-07 09:00:00", "2025-06-08 01:00:00"),
    inv(109, 7, "INV", "posted", "2025-06-09 09:00:00", "2025-06-10 01:00:00"),
    inv(110, None, "INV", "posted", "2025-06-11 09:00:00", "2025-06-12 01:00:00"),
    inv(111, 3, "INV", "posted", "2026-07-01 00:00:00", "2026-07-01 02:00:00"),
    inv(112, 3, "INV", "posted", "2024-01-01 00:00:00", "2024-01-02 01:00:00"),
    inv(112, 3, "INV", "posted", "2024-01-01 00:00:00", "2024-01-02 01:00:00"),
]


def line(iid, no, pid, qty, amount, loaded="2025-07-01 00:00:00"):
    amt = None if amount is None else Decimal(amount)
    price = None if amount is None else Decimal(amount)
    return (iid, no, pid, qty, price, Decimal("0.00"), amt, ts(loaded))


LINES_ROWS = [
    line(100, 1, 50, 1, "10.00"), line(100, 1, 50, 1, "10.00"), line(100, 2, 50, 1, "20.00"),
    line(101, 1, 50, 1, "10.00"), line(101, 2, 20, 1, "5.00"),
    line(102, 1, 50, 1, "10.00"), line(102, 2, 30, 1, "7.00"), line(102, 3, 70, 1, "1.00"),
    line(102, 4, None, 1, "1.00"),
    line(103, 1, 40, 1, "7.00"), line(103, 2, 40, 1, None),
    line(104, 1, 50, 1, "10.00"),
    line(999, 1, 20, 1, "99.00"),
    line(106, 1, 40, 5, "50.00"),
    line(107, 1, 50, -1, "-10.00"),
    line(108, 1, 20, 1, "4.00"),
    line(109, 1, 30, 1, "3.00"),
    line(110, 1, 30, 1, "3.00"),
    line(111, 1, 20, 1, "2.00"),
    line(112, 1, 30, 1, "1.00"),
]

CHANGES_ROWS = [
    (1, 1, "U", ts("2026-07-02 00:00:00"), "C1", "Shop One", 2, "online", 13.7, 100.5, "active"),
    (2, 8, "I", ts("2026-07-03 00:00:00"), "C8", "New Shop", 1, "online", 13.9, 100.9, "active"),
    (2, 8, "I", ts("2026-07-03 00:00:00"), "C8", "New Shop", 1, "online", 13.9, 100.9, "active"),
    (3, 7, "D", ts("2026-07-04 00:00:00"), None, None, None, None, None, None, None),
    (4, 3, "U", ts("2020-01-01 00:00:00"), "C3", "Stale", 2, "online", 1.0, 1.0, "closed"),
    (5, 9, "D", ts("2026-07-05 00:00:00"), None, None, None, None, None, None, None),
]


def hand_tables(spark) -> SourceTables:
    return SourceTables(
        sales_areas=spark.createDataFrame(AREAS, SALES_AREAS),
        products=spark.createDataFrame(PRODUCTS_ROWS, PRODUCTS),
        outlets=spark.createDataFrame(OUTLETS_ROWS, OUTLETS),
        invoices=spark.createDataFrame(INVOICES_ROWS, INVOICES),
        invoice_lines=spark.createDataFrame(LINES_ROWS, INVOICE_LINES),
        outlet_changes=spark.createDataFrame(CHANGES_ROWS, OUTLET_CHANGES),
    )


# ---------------------------------------------------------------- plain-Python statements of the rules

def brute_purchases(start=ts("2024-01-01 00:00:00"), end=ts("2026-07-01 00:00:00")):
    best = {}
    for r in INVOICES_ROWS:
        key = (r[9], r[5] == "void")
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    headers = {i: r for i, (_, r) in best.items()}
    outlets = {o[0]: o for o in OUTLETS_ROWS}
    areas = {a[0] for a in AREAS}
    products = {p[0] for p in PRODUCTS_ROWS}
    lines = {(r[0], r[1]): r for r in LINES_ROWS}
    agg = {}
    for (iid, _), r in lines.items():
        h = headers.get(iid)
        if h is None or h[4] != "INV" or h[5] != "posted" or h[2] is None or not (start <= h[6] < end):
            continue
        if r[2] not in products or h[2] not in outlets or outlets[h[2]][3] not in areas:
            continue
        key = (h[2], outlets[h[2]][3], r[2])
        invs, qty, amt = agg.get(key, (set(), 0, Decimal("0")))
        agg[key] = (invs | {iid}, qty + r[3], amt + (r[6] or Decimal("0")))
    return {k: (len(v[0]), v[1], v[2]) for k, v in agg.items()}


def brute_suggestions(purchases, n=10):
    score, sales = {}, {}
    for (o, a, p), (_, _, amt) in purchases.items():
        score[(a, p)] = score.get((a, p), 0) + 1
        sales[(a, p)] = sales.get((a, p), Decimal("0")) + amt
    areas = {a[0] for a in AREAS}
    out = {}
    for o in OUTLETS_ROWS:
        if o[8] != "active" or o[3] not in areas:
            continue
        ranked = sorted((p for (a, p) in score if a == o[3]), key=lambda p: (-score[(o[3], p)], -sales[(o[3], p)], p))
        owned = {p for (oo, a, p) in purchases if oo == o[0]}
        picks = [p for p in ranked if p not in owned][:n]
        for i, p in enumerate(picks, 1):
            out[(o[0], p)] = (o[3], score[(o[3], p)], i)
    return out
