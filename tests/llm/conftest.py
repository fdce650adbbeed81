import pytest

from reelshelf.llm import frames, linking, packed


@pytest.fixture
def as_on_a_large_corpus(monkeypatch, settings):
    """Lower the size thresholds so that small inputs exercise the large-corpus code paths."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        }
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 4)
    monkeypatch.setattr(linking, "CELL_ROWS", 12)
    monkeypatch.setattr(packed, "SHARD_BYTES", 20_000)


@pytest.fixture(params=["small", "large"])
def at_either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_on_a_large_corpus")
