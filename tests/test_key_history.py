"""The state of a key: right after late and repeated changes, with few accesses."""

from collections import Counter

from pyspark.sql import Row

from landfall.streaming.keyed_tables import KeyHistory


class State(dict):
    """A value or map state in memory that counts its accesses."""

    def __init__(self, calls):
        super().__init__()
        self.calls = calls

    def get(self):
        self.calls["get"] += 1
        return super().get("value")

    def exists(self):
        self.calls["exists"] += 1
        return "value" in self

    def update(self, value):
        self.calls["update"] += 1
        self["value"] = value

    def containsKey(self, key):
        self.calls["contains"] += 1
        return key in self

    def updateValue(self, key, value):
        self.calls["put"] += 1
        self[key] = value

    def iterator(self):
        return iter(self.items())


class Handle:
    def __init__(self, calls):
        self.getValueState = self.getMapState = lambda *_: State(calls)


def change(seq, value):
    return Row(seq=seq, op="update", reason=None, named=[0], vals=[value, None])


def test_changes_in_sequence_need_few_accesses():
    calls, history = Counter(), KeyHistory()
    history.init(Handle(calls))
    history.handleInitialState(("k",), Row(vals=["a", "b"]), None)
    assert calls == {"update": 1}
    apply = lambda *changes: list(history.handleInputRows(("k",), iter(changes), None))[-1:]
    assert apply(change(5, "five"))[0].vals == ["five", "b"]
    calls.clear()
    assert apply(change(7, "seven"), change(8, "eight"))[0].vals == ["eight", "b"]
    assert calls == {"get": 1, "put": 2, "update": 1}
    assert apply(change(6, "late"))[0].vals == ["eight", "b"]
    assert not apply(change(7, "again"))
