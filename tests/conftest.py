import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tableferry import ParquetWarehouse
from tests.extracts import write_awkward_extract, write_empty_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Allow two attempts per task so that tests can exercise task retries.
        SparkSession.builder.master("local[8,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with DST to expose unintended conversions of TIMESTAMP_NTZ values.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    java = session._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_dir / "derby.log"))
    java.util.TimeZone.setDefault(java.util.TimeZone.getTimeZone("UTC"))
    return session


@pytest.fixture
def warehouse(spark):
    return ParquetWarehouse.scratch(spark)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["plain", "awkward", "empty"])
def extract(request, data_dir, tmp_path_factory):
    """Return a shop extract directory: unmodified, with extreme keys and extra nulls, or empty."""
    if request.param == "plain":
        return str(data_dir / "sf0.01")
    extract_dir = tmp_path_factory.mktemp(request.param)
    write_fn = (
        write_awkward_extract if request.param == "awkward" else write_empty_extract
    )
    write_fn(data_dir / "sf0.001", extract_dir)
    return str(extract_dir)
