"""Shared fixtures. The Spark session uses a time zone far from UTC to catch time-zone-dependent results."""

import pytest

from commentlake.lexicon import Lexicon
from commentlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.broadcast.blockSize": "256k",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lexicon():
    return Lexicon(
        cleaning_stop_words=frozenset(
            {"the", "this", "and", "can", "not", "then", "you're"}
        ),
        feature_stop_words=frozenset({"very", "please"}),
        lemmas={
            "videos": "video",
            "media": "medium",
            "ads": "ad",
            "cans": "can",
            "mens": "men",
            "men": "man",
        },
        emoji_ranges=(
            (0x200D, 0x200D),
            (0x2600, 0x27BF),
            (0xFE0E, 0xFE0F),
            (0x1F300, 0x1F64F),
        ),
    )


@pytest.fixture
def folder(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
