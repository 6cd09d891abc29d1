"""Tests for debounce and cooldown against an event-by-event timer simulation."""

import random
from datetime import timedelta

import pytest

from duewatch import Pacing
from duewatch.operators.pacing import (
    debounce_events,
    compute_scheduled_refreshes,
    throttle_events,
)
from tests.helpers import ts_at, to_multiset, make_df, simulate_firings

# In seconds: (event times, firing times with debounce only, firing times with debounce and cooldown).
EXAMPLES = [
    ([0], [10], [10]),
    ([0, 5, 12], [22], [22]),
    ([0, 10], [20], [20]),
    ([0, 10.000001], [10, 20.000001], [10, 70]),
    ([0, 20, 40], [10, 30, 50], [10, 70]),
    ([0, 20, 65], [10, 30, 75], [10, 75]),
    ([0, 20, 70], [10, 30, 80], [10, 80]),
    ([0, 100], [10, 110], [10, 110]),
    ([0, 20, 75, 135], [10, 30, 85, 145], [10, 70, 130, 190]),
]


@pytest.mark.parametrize(
    "operator, column", [(debounce_events, 1), (throttle_events, 2)]
)
def test_firing_times_match_examples(spark, operator, column):
    def make_rows(index):
        return [
            (n, ts_at(second))
            for n, example in enumerate(EXAMPLES)
            for second in example[index]
        ]

    firings_df = operator(make_df(spark, "change_events", make_rows(0)))
    assert to_multiset(firings_df, "company_id", "fired_at") == to_multiset(
        make_rows(column)
    )


@pytest.mark.parametrize(
    "debounce, cooldown", [(10, 60), (10, 0), (7, 7), (7, 8), (3600, 100_000)]
)
@pytest.mark.parametrize("signals_per_lane", [0, 1000])
def test_throttle_matches_simulation_across_day_boundaries(
    spark, debounce, cooldown, signals_per_lane
):
    rng = random.Random(debounce + cooldown)
    events = []
    reset_gap = abs(2 * cooldown - debounce)
    gaps = [0, 1, debounce, debounce + 1e-6, cooldown, reset_gap, 2 * cooldown + 20]
    for company_id in range(150):
        for midnight in (0, 86_400):
            second = midnight - rng.randrange(6 * (debounce + cooldown))
            for _ in range(12):
                second += rng.choice([*gaps, rng.randrange(debounce + cooldown)])
                events.append((company_id, ts_at(second)))
    pacing = Pacing(timedelta(seconds=debounce), timedelta(seconds=cooldown))
    firings_df = throttle_events(
        make_df(spark, "change_events", events), pacing, signals_per_lane
    )
    assert to_multiset(firings_df) == to_multiset(
        simulate_firings(events, debounce, cooldown)
    )


@pytest.mark.parametrize("signals_per_lane", [0, 1_000_000])
def test_throttle_matches_simulation_for_continuous_multi_day_activity(
    spark, signals_per_lane
):
    events = [
        (gap, ts_at(second))
        for gap in (9, 29, 30, 61)
        for second in range(0, 9 * 86_400, gap)
    ]
    firings_df = throttle_events(
        make_df(spark, "change_events", events), Pacing(), signals_per_lane
    )
    assert to_multiset(firings_df) == to_multiset(simulate_firings(events))


def test_event_on_interval_boundary_is_deferred_to_next_refresh(spark):
    events_df = make_df(
        spark, "change_events", [(1, ts_at(second)) for second in (-1e-6, 0, 0, 119)]
    )
    assert to_multiset(
        compute_scheduled_refreshes(events_df, timedelta(minutes=2))
    ) == to_multiset([(1, ts_at(0), 1, 1), (1, ts_at(120), 3, 120_000_000)])


def test_debounce_must_be_positive():
    with pytest.raises(ValueError):
        Pacing(debounce=timedelta(0))
