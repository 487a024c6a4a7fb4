"""Fixtures for the corpus tests."""

import pytest

from tallyhouse.llm import frames


@pytest.fixture
def without_broadcasts(without_broadcasts, monkeypatch):
    """Also disable broadcasting of findings, to simulate a very large corpus."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_FINDINGS_BYTES", -1)
