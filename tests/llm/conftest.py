import os
from pathlib import Path

import pytest

from cratewise.llm import joins
from tests.llm.corpus import configured


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Force large-corpus code paths: shuffle joins only, a low hot-key threshold and no partition coalescing."""
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 5)
    settings = {
        joins.BROADCAST_THRESHOLD_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
