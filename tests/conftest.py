from __future__ import annotations

import os

import pytest

from stopclock import build_session
from tests import feeds


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            # Test inputs are tiny, so the optimising JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Use neither UTC nor the feed's time zone, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
            # Shuffle row counts are summed from stage metrics, which Spark evicts beyond this many stages.
            "spark.ui.retainedStages": "100000",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_feed() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_feed() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_feed(tmp_path_factory, small_feed) -> str:
    """The small feed plus a dense network with dirty data, ties, duplicates and skew towards one trip."""
    return feeds.write_feed(
        tmp_path_factory.mktemp("rough"),
        base=small_feed,
        **feeds.generate_edge_case_tables(),
    )


@pytest.fixture(scope="session")
def worked_feed(tmp_path_factory) -> str:
    """A feed of eight pings with hand-computed expected results."""
    return feeds.write_feed(
        tmp_path_factory.mktemp("worked"), **feeds.make_worked_example_tables()
    )


@pytest.fixture(scope="session")
def empty_feed(tmp_path_factory) -> str:
    return feeds.write_feed(tmp_path_factory.mktemp("empty"))
