"""The per-key state function of request rendering, driven with a stand-in state."""

from __future__ import annotations

import pandas as pd

from pairmill.streaming import requests


class State:
    """Holds one tuple, like the group state the streaming engine passes in."""

    def __init__(self, value=None):
        self.value = value

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = tuple(value)


def _emitted(frames):
    return [tuple(r) for f in frames for r in f.itertuples(index=False)]


def _attempts(*rows):
    return pd.DataFrame(rows, columns=["session_id", "client_seq", "_at", "request_id", "prompt_text"])


def test_request_state_keeps_the_earliest_attempt():
    state = State()
    key = (7, 1)
    out = _emitted(requests.keep_earliest(key, iter([_attempts((7, 1, 50, 9, "late"), (7, 1, 40, 8, "early"))]), state))
    assert out == [(7, 1, 40, 8, "early")] and state.get == (40, 8)
    # A retry received later is ignored; an attempt received at the same time with a
    # smaller id, or earlier, replaces the stored one (even when it does not render).
    assert _emitted(requests.keep_earliest(key, iter([_attempts((7, 1, 60, 3, "retry"))]), state)) == []
    assert _emitted(requests.keep_earliest(key, iter([_attempts((7, 1, 40, 5, "tie"))]), state)) == [(7, 1, 40, 5, "tie")]
    assert _emitted(requests.keep_earliest(key, iter([_attempts((7, 1, 10, 99, None))]), state)) == [(7, 1, 10, 99, None)]
