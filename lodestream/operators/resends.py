"""Resend detection state function for ``applyInPandasWithState``.

Kept free of package imports and pickled by value, so executors need nothing
but pandas to run it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# A message is a resend when a kept message with the same body is at most
# this much older.
RESEND_WINDOW_SECONDS = 600
OUTPUT_SCHEMA = "hub STRING, partition STRING, sequence_number BIGINT, enqueued_time TIMESTAMP"
# One entry per kept message: the 32 bytes of its body's digest, and its enqueue time in microseconds.
STATE_SCHEMA = "digests BINARY, times BINARY"
# How far back kept times are remembered, counted from the newest message of their key.
MEMORY_SECONDS = 7 * 24 * 3600
# Keys that the bodies of one hub are dealt to.  Calling the function costs about a millisecond a key, however few rows
# the key has, so a key holds many bodies.
BUCKETS = 1024


def first_sends(body, times, known, window):
    """Which rows are kept, for rows in order of (body, time, ``known`` ones first); ``known`` rows were kept before.

    A row with no other of its body up to ``window`` before it is always kept.  Such rows and known ones begin stretches,
    and only a stretch longer than ``window`` can hold further kept rows.  They are found in jumps, one for each.
    """
    begins = np.r_[True, (body[1:] != body[:-1]) | (times[1:] - times[:-1] > window)] | known
    starts = np.flatnonzero(begins)
    ends = np.r_[starts[1:], len(times)]
    long = times[ends - 1] - times[starts] > window
    for i, end in zip(starts[long].tolist(), ends[long].tolist()):
        while (i := i + int(np.searchsorted(times[i:end], times[i] + window, side="right"))) < end:
            begins[i] = True
    return begins


def keep_first_sends(key, chunks, state):
    """Per hub and body: keep a message unless a kept one is at most 10 minutes older.

    A key holds the messages of many bodies, told apart by ``digest``; without that column they all have one body.
    Messages of one body within a micro-batch are taken in (enqueued_time,
    partition, sequence_number) order; a micro-batch is bounded by the
    source's rate limit.  The state is the enqueue times kept so far.  A late
    message is judged by those at or before its own time.
    One that comes after its body was forgotten is kept, never lost.
    """
    if state.hasTimedOut:
        state.remove()
        return
    frames = [c for c in chunks if len(c)]
    if not frames:
        return
    batch = pd.concat(frames)
    digests, times = (np.frombuffer(x, kind) for x, kind in zip(state.get if state.exists else (b"", b""), ("V32", np.int64)))
    old = len(times)
    new = b"".join(batch["digest"]) if "digest" in batch else bytes(32 * len(batch))
    digests = np.concatenate([digests, np.frombuffer(new, "V32")])
    times = np.concatenate([times, batch["enqueued_time"].to_numpy().astype("datetime64[us]").astype(np.int64)])
    body = pd.factorize(np.array(digests.tolist(), object))[0]
    partition = np.r_[np.zeros(old, np.int64), pd.factorize(batch["partition"], sort=True)[0]]
    sequence = np.r_[np.zeros(old, np.int64), batch["sequence_number"].to_numpy()]
    order = np.lexsort((sequence, partition, np.arange(len(times)) >= old, times, body))
    keep = np.zeros(len(times), bool)
    keep[order] = first_sends(body[order], times[order], order < old, RESEND_WINDOW_SECONDS * 1_000_000)
    held = keep & (times >= times.max() - MEMORY_SECONDS * 1_000_000)
    state.update((digests[held].tobytes(), times[held].tobytes()))
    state.setTimeoutDuration(MEMORY_SECONDS * 1000)
    yield batch.loc[keep[old:], ["hub", "partition", "sequence_number", "enqueued_time"]]


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["keep_first_sends"]))
