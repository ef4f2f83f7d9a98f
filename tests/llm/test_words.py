"""Reading texts batch by batch."""

import pyarrow as pa

from barflow.llm.words import freed


def test_memory_of_earlier_batches_is_given_back(monkeypatch):
    """All batches come through in order, and unused memory is released before each next one."""
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    assert [(n, len(released)) for n in freed(iter([1, 2, 3]))] == [(1, 0), (2, 1), (3, 2)]
    assert len(released) == 3
