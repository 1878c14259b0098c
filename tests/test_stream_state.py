"""The streaming state functions, driven directly: results do not depend on how a device's rows
are cut into micro-batches, late rows and repeats are dropped, and state stays constant-size."""

import numpy as np
import pandas as pd

from flowwatch.streaming import detection, monitor
from flowwatch.streaming.detection import window_device
from flowwatch.streaming.monitor import monitor_device


class State:
    """Stand-in for Spark's per-key group state."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = tuple(value)


def _detections(n=60, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.choice(["Normal", "DDoS", "Botnet"], size=n, p=[0.5, 0.3, 0.2])
    conf = rng.choice([0.5, 0.85, 0.8499, 0.9, 0.95], size=n)
    ts = np.cumsum(rng.integers(1, 15, size=n)) * 1_000_000
    rows = pd.DataFrame({"device_id": 7, "detection_id": np.arange(n) + 100, "flow_ts_us": ts,
                         "recv_us": ts + 5, "predicted_label": labels, "confidence": conf,
                         "prob_normal": 0.1, "prob_ddos": 0.1, "prob_botnet": 0.1})
    late = rows.iloc[[10, 30]].copy()
    late["recv_us"] = late["recv_us"] + 10**9
    return pd.concat([rows, late, rows.iloc[[40]]], ignore_index=True)


def _run(fn, rows, cuts):
    state, outs = State(), []
    order = rows.sort_values(["recv_us", "detection_id"])
    bounds = [0, *cuts, len(order)]
    for a, b in zip(bounds, bounds[1:]):
        part = order.iloc[a:b].sample(frac=1.0, random_state=a)
        outs.extend(fn((7,), iter([part]), state))
    return pd.concat(outs, ignore_index=True), state


def _final(out, kind, key):
    part = out[out["kind"] == kind].copy()
    return part.drop_duplicates(subset=key, keep="last").sort_values(key).reset_index(drop=True)


def test_monitor_state_is_independent_of_cuts():
    rows = _detections()
    whole, st_whole = _run(monitor_device, rows, [])
    cut, st_cut = _run(monitor_device, rows, [7, 8, 25, 41, 60])
    for kind, key in (("event", ["seq"]), ("gate", ["seq"]), ("episode", ["episode_no"])):
        a, b = _final(whole, kind, key), _final(cut, kind, key)
        assert a.drop(columns=["kind"]).equals(b.drop(columns=["kind"])), kind
    assert st_whole.get == st_cut.get
    events = whole[whole["kind"] == "event"]
    assert list(events["seq"]) == list(range(1, 61))
    assert st_whole.get[-1] == 3


def test_window_state_is_independent_of_cuts():
    rng = np.random.default_rng(1)
    n = 25
    ts = np.cumsum(rng.integers(1, 5, size=n)) * 1_000_000
    rows = pd.DataFrame({"device_id": 3, "flow_id": np.arange(n) + 1, "ts_us": ts,
                         "_vec": [np.array([float(i), 1.0]) for i in range(n)],
                         "label": ["Normal"] * n, "recv_us": ts})
    late = rows.iloc[[4]].copy()
    late["recv_us"] = late["recv_us"] + 10**9
    rows = pd.concat([rows, late], ignore_index=True)

    def run(cuts):
        state, outs = State(), []
        order = rows.sort_values(["recv_us", "flow_id"])
        bounds = [0, *cuts, len(order)]
        for a, b in zip(bounds, bounds[1:]):
            outs.extend(window_device((3,), iter([order.iloc[a:b]]), state))
        out = pd.concat(outs, ignore_index=True)
        return out[out["kind"] == "window"].reset_index(drop=True), state

    whole, s1 = run([])
    cut, s2 = run([3, 9, 10, 17])
    assert list(whole["flow_idx"]) == list(range(10, n + 1))
    assert [w[0][0] for w in whole["window"]] == [float(i) for i in range(0, n - 9)]
    assert whole[["flow_idx", "last_flow_id"]].equals(cut[["flow_idx", "last_flow_id"]])
    assert s1.get[3] == s2.get[3] == 1
    assert len(s1.get[4]) == 9


def test_output_frames_are_made_in_one_piece(monkeypatch):
    """Not field by field, which costs more than a device's rows; windows and unset fields stay as they are."""
    monkeypatch.setattr(pd, "Series", None)
    window = [[0.5, 1.0]] * 10
    frame = detection._frame([dict(device_id=1, kind="window", window=window), dict(device_id=1, kind="late", late=2)])
    assert frame["window"].tolist() == [window, None] and frame["late"].tolist() == [None, 2]
    frame = monitor._frame([dict(device_id=1, seq=3), dict(device_id=1, accepted=True)])
    assert frame["seq"].tolist() == [3, None] and frame["accepted"].tolist() == [None, True]
