from __future__ import annotations

import os
from pathlib import Path

import pytest

from wxarchive.llm.storage import ship_library


@pytest.fixture(autouse=True)
def modules_on_workers(spark):
    ship_library(spark)


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (id, text) pairs, with extra columns whose names the operators use themselves."""

    def build(rows):
        full = [(i, text, "x", i, 0.5, 7) for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, digest string, component_id long, score double, n_bytes int")

    return build


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
