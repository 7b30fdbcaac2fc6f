"""Tests for the coupon jobs' side outputs and out-of-order events in the coupon stream."""

from __future__ import annotations

from collections import Counter

import pytest

from liftlab.operators.offers import OFFERS
from liftlab.plans import coupons, design
from liftlab.plans.marketplace import CAMPAIGN_START, Marketplace
from liftlab.sources.store import VersionedTable
from liftlab.streaming.coupon_spend import (
    CouponSpendStream,
    union_redemptions_and_orders,
)
from tests.support import assert_same_rows, run_reference_sql


def test_ledger_quarantines_rows_without_matching_order(spark, odd_tables, tmp_path):
    marketplace = Marketplace(spark, odd_tables)
    ledger_df = coupons.order_profit_ledger(spark, odd_tables, str(tmp_path))
    order_ids = {row.order_id for row in ledger_df.collect()} - {None}
    for name, table in (
        ("margins", "order_margins"),
        ("redemptions", "coupon_redemptions"),
    ):
        unmatched_rows = [
            tuple(row)
            for row in marketplace.table(table).collect()
            if row.order_id not in order_ids
        ]
        assert unmatched_rows
        assert_same_rows(
            VersionedTable(spark, f"{tmp_path}/unmatched_{name}").read(), unmatched_rows
        )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_next_campaign_targets_half_of_each_segment(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    campaign_df = design.next_campaign_export(spark, data_dir, output=str(tmp_path))
    assert_same_rows(
        campaign_df.drop("is_target"),
        run_reference_sql("next_campaign_offers", data_dir),
    )
    rows = campaign_df.collect()
    arm_sizes = Counter((row.segment, row.is_target) for row in rows)
    assert all(
        abs(arm_sizes[segment, "target"] - arm_sizes[segment, "control"]) <= 1
        for segment, _ in arm_sizes
    )
    for offer in OFFERS:
        send_list_df = VersionedTable(
            spark, f"{tmp_path}/send_lists/{offer.replace(' ', '_')}"
        ).read()
        expected = [
            row[:-1] for row in rows if (row.offer, row.is_target) == (offer, "target")
        ]
        assert_same_rows(send_list_df, expected)
    assignments_df = VersionedTable(spark, f"{tmp_path}/ab_test_ref").read()
    assert_same_rows(assignments_df, [(row.customer_id, row.is_target) for row in rows])


def test_redemptions_are_matched_to_late_arriving_orders(spark, odd_tables, tmp_path):
    marketplace = Marketplace(spark, odd_tables)
    job = CouponSpendStream(
        spark, str(tmp_path), marketplace.assignments, CAMPAIGN_START
    )
    job.process(
        union_redemptions_and_orders(
            marketplace.redemptions, marketplace.feed.limit(0)
        ),
        0,
    )
    assert job.result().filter("charged > 0").isEmpty()
    for version in (1, 2):
        orders_df = marketplace.feed.filter(
            f"pmod(hash(received_at, items), 2) = {version - 1}"
        )
        job.process(
            union_redemptions_and_orders(marketplace.redemptions.limit(0), orders_df),
            version,
        )
    assert_same_rows(job.result(), run_reference_sql("stream_coupon_spend", odd_tables))
