"""The resend rule across micro-batches, driven with a stand-in for the group state."""

import datetime as dt
import random

import pandas as pd

from lodestream.operators.resends import MEMORY_SECONDS, RESEND_WINDOW_SECONDS, keep_first_sends

T0 = dt.datetime(2026, 3, 1)


class FakeState:
    """Holds one group's state between calls, like Spark's GroupState."""

    def __init__(self):
        self.value, self.duration, self.hasTimedOut = None, None, False

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutDuration(self, ms):
        self.duration = ms


def _frame(rows):
    return pd.DataFrame(rows, columns=["hub", "partition", "sequence_number", "enqueued_time"])


def _greedy(times):
    kept, last = [], None
    for t in sorted(times):
        if last is None or (t - last).total_seconds() > RESEND_WINDOW_SECONDS:
            kept.append(t)
            last = t
    return kept


def test_batches_in_a_row_match_one_pass():
    rng = random.Random(3)
    # Made-up send times of one body: bursts, exact 10-minute gaps and long pauses.
    offsets = sorted({rng.choice([0, 1, 599, 600, 601, 1200, 3600]) + rng.randint(0, 4000) for _ in range(300)})
    offsets += [offsets[-1] + 600, offsets[-1] + 1200, offsets[-1] + 1201]
    times = [T0 + dt.timedelta(seconds=o) for o in offsets]
    rows = [("wad", str(i % 3), i, t) for i, t in enumerate(times)]
    for cut in (1, 7, 50, len(rows)):
        state, kept = FakeState(), []
        for start in range(0, len(rows), cut):
            chunk = rows[start:start + cut]
            halves = [_frame(chunk[: len(chunk) // 2]), _frame(chunk[len(chunk) // 2:])]
            for out in keep_first_sends(("wad", "d"), iter(halves), state):
                kept.extend(out["enqueued_time"].tolist())
        assert [pd.Timestamp(t).to_pydatetime() for t in kept] == _greedy(times), cut
        assert state.duration == MEMORY_SECONDS * 1000


def test_many_bodies_of_one_key_are_told_apart():
    rng = random.Random(4)
    # Made-up send times of 40 bodies, some sent often and some once.
    sent = [(bytes([rng.randrange(40) ** 2 // 40]) * 32, T0 + dt.timedelta(seconds=rng.randrange(20_000))) for _ in range(600)]
    sent.sort(key=lambda x: x[1])
    for cut in (1, 50, len(sent)):
        state, kept = FakeState(), []
        for at in range(0, len(sent), cut):
            some = _frame([("wad", "0", at + i, t) for i, (_, t) in enumerate(sent[at:at + cut])])
            some["digest"] = [d for d, _ in sent[at:at + cut]]
            for out in keep_first_sends(("wad", 0), iter([some]), state):
                kept += [sent[n] for n in out["sequence_number"]]
        assert sorted(kept) == sorted((d, t) for d in {d for d, _ in sent} for t in _greedy([t for e, t in sent if e == d])), cut


def test_state_is_bounded_by_enqueue_time():
    state = FakeState()
    for n in range(30):
        some = _frame([("wad", "0", n, T0 + dt.timedelta(days=n))]).assign(digest=[bytes([n]) * 32])
        assert [len(out) for out in keep_first_sends(("wad", 0), iter([some]), state)] == [1]
    assert len(state.value[1]) == 8 * 8


def test_late_messages_are_judged_by_earlier_ones_only():
    state, hours = FakeState(), lambda h, s=0: T0 + dt.timedelta(hours=h, seconds=s)
    batches = [[hours(9)], [hours(6), hours(6, 300), hours(9)], [hours(6, 601), hours(8, 3599)]]
    kept = [out["enqueued_time"].tolist() for n, times in enumerate(batches)
            for out in keep_first_sends(("wad", "d"), iter([_frame([("wad", "0", n, t) for t in times])]), state)]
    assert kept == [[hours(9)], [hours(6)], [hours(6, 601), hours(8, 3599)]]


def test_timed_out_state_is_dropped():
    state = FakeState()
    state.update(([0],))
    state.hasTimedOut = True
    assert list(keep_first_sends(("wad", "d"), iter([]), state)) == [] and not state.exists
