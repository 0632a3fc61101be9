import os
import shutil
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from faresight.session import build_session
from tests.support import feed_table, message, trip, trip_table

GROWING_TABLES = ("trips", "trips_next", "trip_feed", "trip_messages", "question_log")
FIXED_TABLES = ("feed_schemas", "forest_nodes", "intent_catalog")


def pytest_addoption(parser):
    parser.addoption(
        "--data-set", default="sf0.001", help="subfolder of TEST_DATA_DIR to test on"
    )
    parser.addoption("--slow", action="store_true", help="also run the long sweeps")


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--slow"):
        slow_items = [item for item in items if item.get_closest_marker("slow")]
        config.hook.pytest_deselected(items=slow_items)
        items[:] = [item for item in items if item not in slow_items]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--data-set")
    )


@pytest.fixture(scope="session")
def larger_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that patches a method to raise ``OSError``.

    With ``after=True``, the original method runs before the error is raised.
    """

    @contextmanager
    def inject_failure(target, method_name, after=False):
        original = getattr(target, method_name)

        def fail(*args, **kwargs):
            if after:
                original(*args, **kwargs)
            raise OSError("simulated crash")

        with monkeypatch.context() as patch:
            patch.setattr(target, method_name, fail)
            yield

    return inject_failure


@pytest.fixture(scope="session", params=["empty", "single", "identical", "tied"])
def edge_case_dir(request, data_dir, tmp_path_factory):
    """Return a directory of tables with no rows, one row, identical rows, or ties and null keys."""
    folder = tmp_path_factory.mktemp(request.param)
    for name in FIXED_TABLES:
        shutil.copy(f"{data_dir}/{name}.parquet", folder)
    n_rows = {"empty": 0, "single": 1}.get(request.param, 130)
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")[:n_rows]
        for name in GROWING_TABLES
    }
    make_trip, make_message = (
        (_tied_trip, _tied_message)
        if request.param == "tied"
        else _DUPLICATE_ROW_FACTORIES
    )
    tables["trips"] = trip_table(
        make_trip(i, datetime(2024, 1, 9)) for i in range(n_rows)
    )
    tables["trips_next"] = trip_table(
        make_trip(i + 120, datetime(2024, 2, 1)) for i in range(n_rows)
    )
    tables["trip_feed"] = feed_table(make_message(i) for i in range(n_rows))
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


_DUPLICATE_ROW_FACTORIES = (lambda no, day: trip(no, pickup=day), lambda no: message(7))


def _tied_trip(no, first_day):
    return trip(
        no,
        pickup=first_day + timedelta(hours=no // 4),
        vendorid=[1, None, 2][no % 3],
        trip_distance=[2.0, 2.0, 0.1, 2.0, 90_000.0 if no > 115 else 3.0][no % 5],
        tip_amount=None,
        pulocationid=[10, 10, 10, 10, 264, -7, None][no % 7],
    )


def _tied_message(no):
    return message(
        no,
        vendor_id=[None, " 1 ", "1\n"][no % 3],
        fare_amount=[10.0, float("nan"), 1000.0, 0.0][no % 4] if no != 125 else 1000.01,
        total_amount=[0.0, -0.0, None, float("nan")][no % 4] if no < 12 else 12.0 + no,
    )
