"""A small freight dataset covering the edge cases that the table schemas allow.

All data, including the malformed lines, is synthetic.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from tests.builders import (
    as_line,
    commitment,
    cost,
    make_csv_lines,
    timestamp_at,
    plan_row,
    shipment,
    week,
)

# U+FF5E sorts before the truck emoji (U+1F69A) by code point, but after it in UTF-16.
LANES = [
    ("North", "A->B"),
    ("North", "a->b"),
    ("North ", "A->B"),
    ("South", "A->B"),
    ("South", "～->C"),
    ("South", "\U0001f69a->C"),
    ("Côte", ' say "D", then\r\nE\\'),
    ("", ""),
]
CARRIERS = ["Haulier", "haulier", "Åkeri", "Long " * 300]
STATUSES = [
    "Closed",
    "Closed",
    " CLOSED ",
    "Accrued",
    "accrued ",
    "Disputed",
    "cloſed",
    "Closed\t",
]
WEEKS = [week(offset) for offset in range(-6, 14) if offset != 3] + [
    week(1) + timedelta(days=1)
]

MALFORMED_FIELD_VALUES = [
    *("", "", " ", "x", "$5", "+1", "1 ", "1\n", "1e3", "1.", ".5", "--1", "١", "a,b"),
    *(
        "2",
        "-1",
        "01",
        "-0",
        "999999999999",
        "1234567890123",
        "1.005",
        "-2.99995",
        "7.0",
    ),
    *(
        "2025-02-30",
        "2025-1-06",
        "0000-01-06",
        "06/01/2025",
        "2025-01-06T",
        "2024-02-29",
    ),
]


def generate_edge_case_tables(seed, size=700):
    rng = random.Random(seed)
    shipments = [_random_shipment(rng, f"S-{i}") for i in range(size)]
    shipments += [
        _random_shipment(rng, id_) for id_ in ("twin-1", "TWIN 1", "solo.9", "--", "é")
    ]
    unbilled_ids = {
        row["shipment_id"] for row in shipments[:size:9] if row["week_start"].day % 2
    }
    billed_ids = [
        row["shipment_id"]
        for row in shipments[:size]
        if row["shipment_id"] not in unbilled_ids
    ]
    costs = [
        _random_cost(rng, id_)
        for id_ in (*billed_ids, "Twin_1", "twin1 ", "SOLO9", "++", "É", "gone")
    ]
    plan = [
        _random_plan_row(rng, week_start, *lane)
        for week_start in (*WEEKS[1:], week(15))
        for lane in (*LANES[:1], *LANES[2:], ("Idle", "X->Y"))
        if rng.random() < 0.9
    ]
    corrected_ids = [*sorted(unbilled_ids), *billed_ids[:60], "unknown", *["S-1"] * 10]
    postings = [
        {
            "posting_id": posting_id,
            "posted_at": _random_timestamp(rng),
            **_random_cost(rng, rng.choice(corrected_ids)),
        }
        for posting_id in rng.sample(range(1000), 260)
    ]
    revisions = [
        {
            "revision_id": revision_id,
            "issued_at": _random_timestamp(rng),
            **_random_plan_row(rng, rng.choice(WEEKS), *rng.choice(LANES)),
        }
        for revision_id in rng.sample(range(1000), 200)
    ]
    new_ids = [f"N-{i}" for i in range(150)] + ["S-1", "S-2"]
    new_plan = [
        _random_plan_row(rng, start, *lane)
        for start in (*WEEKS[:12], week(3))
        for lane in LANES
    ]
    return {
        "shipments": shipments,
        "actual_costs": costs,
        "weekly_plan": plan,
        "late_costs": _generate_change_feed(rng, postings),
        "plan_revisions": _generate_change_feed(rng, revisions),
        "shipment_csv": _generate_csv_lines(
            rng, [_random_shipment(rng, rng.choice(new_ids)) for _ in range(400)]
        ),
        "cost_csv": _generate_csv_lines(
            rng, [_random_cost(rng, rng.choice(new_ids)) for _ in range(300)]
        ),
        "plan_csv": _generate_csv_lines(rng, new_plan + rng.sample(plan, 60)),
        "lane_capacity": [_random_commitment(rng, i) for i in range(300)],
    }


def _random_amount(rng, min_cents, max_cents):
    return Decimal(rng.randint(min_cents, max_cents)).scaleb(-2)


def _random_timestamp(rng):
    """Return a timestamp biased toward Monday midnight, to tie with other entries and cutoffs."""
    return timestamp_at(7 * rng.randint(-6, 20) + rng.choice([0, 0, 0.5, 1, 6.99999]))


def _random_shipment(rng, shipment_id):
    region, lane = LANES[0] if rng.random() < 1 / 3 else rng.choice(LANES)
    return shipment(
        shipment_id,
        rng.choices([rng.randint(1, 40), 8, 0, -8, 987654321], [85, 8, 3, 3, 1])[0],
        week_start=rng.choice(WEEKS),
        region=region,
        lane=lane,
        carrier=rng.choice(CARRIERS),
        ship_mode=rng.choice(["Road", "Road", "Rail"]),
        planned_transit_days=rng.choice([2, 2, 3, -1]),
        actual_transit_days=rng.randint(-1, 5),
        on_time_flag=rng.randint(0, 1),
    )


def _random_cost(rng, shipment_id):
    typical = _random_amount(rng, 100, 9000)
    outlier = _random_amount(rng, 10**11, 10**12)
    linehaul = rng.choices(
        [typical, Decimal(16), Decimal(0), -typical, outlier], [83, 10, 3, 3, 1]
    )[0]
    fuel, accessorial = (
        rng.choice([Decimal(0), _random_amount(rng, -50, 500)]) for _ in range(2)
    )
    discrepancy = _random_amount(rng, -3, 3) if rng.random() < 0.2 else 0
    return cost(
        shipment_id,
        linehaul + fuel + accessorial + discrepancy,
        linehaul_cost=linehaul,
        fuel_surcharge=fuel,
        accessorial_cost=accessorial,
        invoice_status=rng.choice(STATUSES),
    )


def _random_plan_row(rng, week_start, region, lane):
    units = rng.choices([rng.randint(20, 120), 0, -40, 20001], [88, 5, 4, 3])[0]
    rate = Decimal(rng.randint(2000, 25000)).scaleb(-4)
    budget = rng.choices(
        [round(units * rate, 2) + _random_amount(rng, -2, 2), 0, 10**11], [90, 5, 5]
    )[0]
    return plan_row(
        units,
        budget,
        week_start=week_start,
        region=region,
        lane=lane,
        forecast_cost_per_unit=rate,
    )


def _random_commitment(rng, commitment_id):
    region, lane = rng.choice([*LANES, ("Idle", "X->Y")])
    units = rng.choices([rng.randint(5, 90), None, 0, -30], [80, 10, 5, 5])[0]
    lane_week = {"week_start": rng.choice(WEEKS), "region": region, "lane": lane}
    return commitment(commitment_id, units, carrier=rng.choice(CARRIERS), **lane_week)


def _generate_change_feed(rng, entries):
    for entry in rng.sample(entries, len(entries) // 8):
        entry[rng.choice(list(entry)[1:])] = None
    entries += rng.choices(entries, k=len(entries) // 5)
    return rng.sample(entries, len(entries))


def _generate_csv_lines(rng, records):
    raw_lines = [None, "", ",,,,,", ",,,,,,,,,,,", ",".join(records[0])]
    for record in records:
        for column in rng.sample(list(record), rng.choice([0, 0, 0, 1, 2])):
            record = {**record, column: rng.choice(MALFORMED_FIELD_VALUES)}
        raw_lines += [as_line(record)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(raw_lines)
    files = [
        make_csv_lines(raw_lines[i::6], f"file-{i}.csv", 1000 * i, days=7 * i)
        for i in range(6)
    ]
    return [line for lines in files for line in lines] + make_csv_lines(
        [], "bare.csv", 9000, days=42
    )
