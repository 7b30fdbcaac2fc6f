"""Property-based tests that check invariants on generated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from liftlab.operators.lifecycle import NEW, lifecycle_segments
from liftlab.operators.multiplicity import adjust_p_values
from liftlab.operators.orders import SPEND_COLUMNS, latest_orders
from liftlab.operators.running import SlicedWindow, WindowFrame, WindowAggregate
from liftlab.schemas import ORDER, SEGMENT
from tests.made_up import EDGE_CASE_TIMESTAMPS
from tests.support import assert_same_rows, make_df

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

order_feed_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, "", "o1", "o2", "o3", "o4", "o5"]),
        st.sampled_from([None, "a", "A", "b"]),
        st.sampled_from([None, "m1", "m2"]),
        st.sampled_from(EDGE_CASE_TIMESTAMPS),
        st.sampled_from([None, -1.0, 0.0, 5.0]),
        st.sampled_from([None, "[]", "[1]"]),
    ),
    min_size=10,
    max_size=40,
)


@property_test_settings
@given(feed=order_feed_strategy)
def test_latest_orders_is_idempotent_and_ignores_row_order_and_duplicates(spark, feed):
    deduplicated_df = latest_orders(make_df(spark, feed, ORDER))
    assert_same_rows(
        latest_orders(latest_orders(make_df(spark, feed[::-1] * 2, ORDER))),
        deduplicated_df,
    )


@property_test_settings
@given(feed=order_feed_strategy)
def test_column_pruning_does_not_change_values(spark, feed):
    df = make_df(spark, feed, ORDER)
    pruned_df = latest_orders(df, SPEND_COLUMNS)
    assert_same_rows(pruned_df, latest_orders(df).select(pruned_df.columns))


@property_test_settings
@given(feed=order_feed_strategy)
def test_every_customer_is_new_exactly_once(spark, feed):
    weeks = lifecycle_segments(latest_orders(make_df(spark, feed, ORDER))).collect()
    new_week_counts = Counter(
        week.customer_id for week in weeks if week[SEGMENT] == NEW
    )
    assert new_week_counts == Counter({week.customer_id for week in weeks})


def test_sliced_window_aggregates_match_python_reference(spark, many_partitions):
    group_strategy = st.sampled_from(["hot", "hot", "hot", "cold", None])

    @property_test_settings
    @given(
        st.lists(
            st.tuples(group_strategy, st.integers(-9, 9)), min_size=30, max_size=80
        )
    )
    def check(entries):
        rows = [(group, index, value) for index, (group, value) in enumerate(entries)]
        window = SlicedWindow.of(
            make_df(spark, rows, "g string, i int, v int"), ["g"], ["i"]
        )
        aggregated = window.with_totals(
            so_far=WindowAggregate("sum", "v"),
            peak=WindowAggregate("max", "v"),
            lowest_ahead=WindowAggregate("min", "v", WindowFrame.FROM_HERE),
            size=WindowAggregate("sum", "1", WindowFrame.WHOLE_GROUP),
        )
        expected = []
        for group, index, value in rows:
            preceding = [v for g, i, v in rows if g == group and i <= index]
            following = [v for g, i, v in rows if g == group and i >= index]
            size = len(preceding) + len(following) - 1
            expected.append(
                (
                    group,
                    index,
                    value,
                    sum(preceding),
                    max(preceding),
                    min(following),
                    size,
                )
            )
        assert_same_rows(aggregated.rows, expected)

    check()


def test_adjusted_p_values_match_holm_and_benjamini_hochberg(spark, many_partitions):
    p_value_strategy = st.sampled_from(
        [None, 0.0, 0.001, 0.004, 0.01, 0.02, 0.03, 0.2, 0.5, 1.0]
    )

    @property_test_settings
    @given(st.lists(p_value_strategy, min_size=12, max_size=30))
    def check(p_values):
        ranked = list(enumerate(sorted(p for p in p_values if p is not None), start=1))
        m = len(ranked)
        expected = [
            (
                p,
                min(1.0, max((m - j + 1) * q for j, q in ranked[:i])),
                min(m * q / j for j, q in ranked[i - 1 :]),
            )
            for i, p in ranked
        ]
        expected += [(None, None, None)] * p_values.count(None)
        p_values_df = make_df(spark, [(p,) for p in p_values], "p_value double")
        assert_same_rows(adjust_p_values(p_values_df), expected)

    check()
