"""Synthetic marketplace tables for tests. Many rows are deliberately corrupted."""

from __future__ import annotations

import csv
import io
import json
import random
import tarfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from liftlab.plans.marketplace import TABLE_SCHEMAS
from liftlab.schemas import ORDER, RESTAURANT
from tests.support import make_arrow_table

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "17/03/2024 19:05",
    "2024",
    "2024-02-30T10:00:00Z",
    "2024-03-04 10:00:00\n",
    "0001-01-01T00:00:00",
    "1970-01-01T00:00:00.000Z",
    "2024-02-12",
    "2024-02-11T23:59:59.999999Z",
    "2024-02-11T22:30-03:00",
    "2024-04-22T00:00:00Z",
    "2031-06-01T12:00:00+0530",
]
EDGE_CASE_ITEMS = [
    None,
    "",
    "[]",
    "unavailable",
    '{"name":"loose","quantity":4}',
    '[{"name":"cut","quantity":1},{"quan',
    '[{"name":"tail","quantity":1}] and more',
    "[{'name':'single quotes','quantity':1}]",
    '[7,null,"text",[{"quantity":9}],{"name":"pie","quantity":"2.0","unit_price":"3"}]',
    '[\n {"name": 12, "quantity": 0.5, "extras": [{"quantity": 9}]},\n {"Quantity": 3}\n]',
    '[{"name":" caf\\u00e9 ","quantity":"1,5"},{"quantity":"NaN"},{"quantity":true}]',
    '["{\\"quantity\\":5}",{"name":null,"quantity":1e1}]',
]
EDGE_CASE_JSON_LINES = [
    "",
    " \t",
    "export interrupted",
    "null",
    '""',
    '[{"order_id":"in an array"}]',
    '{"order_id":"cut off","customer_id":"c1"',
    '{"order_id":"first"}{"order_id":"second"}',
    "{'order_id':'single quotes'}",
    "{}",
    '{"order_id":"quoted","customer_id":"c1","order_total_amount":"12.5"}',
    '{"order_id":"nested","customer_id":"c1","order_total_amount":{"value":1}}',
    '{"order_id":"flag","customer_id":"c1","order_total_amount":true}',
    '{"order_id":77,"customer_id":"c2","items":[{"quantity":2}],"Order_Total_Amount":"x"}',
    ' {"tags":[],"t\\u0061gs":"last counts","delivery":{"order_id":"inner"},"":1,"rush":false} ',
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows as Parquet tables, leaving the other tables empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_tar_gz(members: dict[str, bytes | None]) -> bytes:
    """Build a tar.gz archive from member names and contents; None creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members.items():
            member = tarfile.TarInfo(name)
            member.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            member.size = len(content or b"")
            archive.addfile(member, io.BytesIO(content or b""))
    return buffer.getvalue()


def to_csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_dirty_marketplace(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a small dataset with frequent bad rows of every kind and one hot customer key."""
    rng = random.Random(seed)
    customers = [f"c{i}" for i in range(90)] + ["", "C1", "c1 "]
    merchants = [f"m{i}" for i in range(12)] + [""]
    first_day = {
        customer: rng.randrange(90) for customer in [*customers, "shared", None]
    }

    def maybe_corrupt(edge_cases, default, rate=0.15):
        return rng.choice(edge_cases) if rng.random() < rate else default

    def make_order():
        customer = maybe_corrupt(
            ["shared"] * 8 + [None], rng.choice(customers[8:]), rate=0.36
        )
        created_at = datetime(2024, 1, 1) + timedelta(
            hours=rng.randrange(24 * first_day[customer], 2688)
        )
        items = [
            {
                "name": f"dish {rng.randrange(9)}",
                "quantity": rng.randint(1, 3),
                "unit_price": 4.5,
            }
            for _ in range(rng.randint(1, 3))
        ]
        return (
            maybe_corrupt([None, None, ""], f"o{rng.randrange(1500)}", rate=0.05),
            customer,
            maybe_corrupt([None, "unlisted"], rng.choice(merchants)),
            maybe_corrupt(
                EDGE_CASE_TIMESTAMPS, f"{created_at.isoformat()}.000Z", rate=0.08
            ),
            maybe_corrupt(
                [None, 0.0, -7.5, 20.0, 20.0, 9000.01], rng.randrange(500, 9000) / 100
            ),
            maybe_corrupt(EDGE_CASE_ITEMS, json.dumps(items)),
            maybe_corrupt([None], rng.choice(["web", "phone_app"])),
            created_at
            + timedelta(seconds=maybe_corrupt([-90, 3600, 86400, 2_000_000], 60.25)),
        )

    def make_restaurant():
        return (
            maybe_corrupt([None, "new"], rng.choice(merchants)),
            maybe_corrupt([None, "0", "$$", " 4"], str(rng.randint(1, 5))),
            maybe_corrupt(
                [" padded ", 'The "Grill", Sul', "Açaí", "back\\slash"],
                "Diner",
                rate=0.3,
            ),
            "Alta",
            maybe_corrupt([None], "grill"),
            "true",
        )

    feed = [make_order() for _ in range(1200)]
    for original in rng.sample(feed, 200):
        col_index = rng.randrange(1, len(original))
        feed.append(
            (*original[:col_index], make_order()[col_index], *original[col_index + 1 :])
        )
    feed += rng.sample(feed, 40)
    rng.shuffle(feed)

    assignments = [
        (customer, ("target", "control")[n % 2])
        for n, customer in enumerate(customers[4:])
    ]
    assignments += [
        (rng.choice(customers), arm)
        for arm in ("target", "control", "Target", None) * 3
    ]
    assignments += [(None, "target"), ("shared", "holdout"), *assignments[:3]]
    consumers = [
        (
            maybe_corrupt([None], rng.choice(customers), rate=0.03),
            maybe_corrupt(
                EDGE_CASE_TIMESTAMPS,
                f"{datetime(2023, 6, 1) + timedelta(days=rng.randrange(300))}",
            ),
            maybe_corrupt([None, 'Two\nlines, "quoted"'], "Name"),
            rng.choice(["pt", "en"]),
            maybe_corrupt(
                [None, "ALTA", "Alta ", "Tiny"], rng.choice(["Alta", "Baixa"])
            ),
            "true",
        )
        for _ in range(150)
    ]
    restaurants = [make_restaurant() for _ in range(18)]

    incoming_orders = [make_order() for _ in range(120)] + rng.sample(feed, 15)
    order_lines = [json.dumps(dict(zip(ORDER.names, row))) for row in incoming_orders]
    order_lines += EDGE_CASE_JSON_LINES * 2
    rng.shuffle(order_lines)
    restaurant_exports = [
        [to_csv_line(make_restaurant()) for _ in range(5)]
        + ["m1,2", "", "m2,3,a,b,c,d,surplus", ",,,,,"],
        [to_csv_line(row) for row in restaurants[:5]] + ["  ", '#5,"",x'],
    ]

    def make_assignment_csv(header, line_terminator):
        rows = []
        for i in rng.sample(range(90), 30):
            coupon_value = maybe_corrupt(["5"], ("", "", "5", "10")[i % 4], rate=0.05)
            arm = maybe_corrupt(
                ["Target", ""], "target" if coupon_value else "control", rate=0.05
            )
            fields = {
                "customer_id": f"c{i}",
                "is_target": arm,
                "coupon_value": coupon_value,
            }
            rows.append(
                to_csv_line(fields.get(name, "São João, Sul") for name in header)
            )
        return line_terminator.join([to_csv_line(header), *rows]).encode("latin-1")

    archives = [
        make_tar_gz(
            {
                "lists": None,
                "lists/a.csv": make_assignment_csv(
                    ["customer_id", "is_target", "coupon_value", "city"], "\n"
                ),
                "lists/b.txt": make_assignment_csv(
                    ["is_target", "extra", "customer_id"], "\r\n"
                ),
                "lists/header.csv": b"customer_id,is_target\n",
                "lists/done": b"",
            }
        )
        for _ in range(4)
    ]
    archives[2] = archives[2][:-20]

    def make_order_ref(order_row):
        return maybe_corrupt([None, "unknown", feed[0][0]], order_row[0])

    def random_cents(upper_bound):
        return maybe_corrupt([None, 0, -500], rng.randrange(1, upper_bound))

    redemptions = [
        (
            2**33 - n,
            make_order_ref(row),
            maybe_corrupt([None, "c9"], row[1]),
            random_cents(1500),
            make_order()[-1],
        )
        for n, row in enumerate(rng.choices(feed, k=700))
    ]
    run_timestamps = [None, datetime(2024, 3, 1), datetime(2024, 4, 1)]
    margins = [
        (n, make_order_ref(row), random_cents(2000), rng.choice(run_timestamps))
        for n, row in enumerate(rng.choices(feed, k=1500))
    ]
    return {
        "order_feed": feed,
        "coupon_redemptions": redemptions,
        "order_margins": margins,
        "ab_test_ref": assignments,
        "consumer": consumers + consumers[:5],
        "restaurant": restaurants + restaurants[:2],
        "order_drop_lines": [
            (f"order.{n % 3}.json.gz", n // 3 + 1, line)
            for n, line in enumerate(order_lines)
        ],
        "restaurant_drop_lines": [
            (f"restaurant.{n}.csv.gz", line_no, line)
            for n, lines in enumerate(restaurant_exports)
            for line_no, line in enumerate(
                [to_csv_line(RESTAURANT.names), *lines], start=1
            )
        ],
        "assignment_archives": [
            (f"ab_test_ref.{n}{'.csv' * (n % 2)}.tar.gz", data)
            for n, data in enumerate(archives)
        ],
    }


def make_uniform_marketplace() -> dict[str, list[tuple]]:
    """Generate customers with identical orders, except for higher target-arm spend in one week."""
    assignments = [(f"c{i}", "target" if i < 3 else "control") for i in range(10)]
    feed = [
        (
            f"{customer}-{day}",
            customer,
            "m1",
            day,
            0.7 if (arm, day) == ("target", "2024-02-20") else 0.1,
            '[{"name":"soup","quantity":0.1}]',
            "web",
            datetime.fromisoformat(day),
        )
        for customer, arm in assignments
        for day in (
            "2024-01-02",
            "2024-02-13",
            "2024-02-14",
            "2024-02-15",
            "2024-02-20",
        )
    ]
    return {"order_feed": feed, "ab_test_ref": assignments}
