import os
from pathlib import Path

import pytest
from newsloom.session import build_session
from newsloom.sources.tables import SCHEMAS
from tests.support import make_frame, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Four cores, with two attempts per task so tests can simulate a worker failure.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema (or input table name) and a list of tuples."""
    return lambda schema, rows: make_frame(spark, SCHEMAS.get(schema, schema), rows)


@pytest.fixture
def folder_of(spark, tmp_path):
    """Write a directory of input tables from lists of tuples. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path / "tables", tables)
