import duckdb
import pytest
from pyspark.sql import SparkSession

from tallyrail.catalog import BUSINESS_TABLES
from tallyrail.session import build_session
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # The tests run many short jobs, for which the optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # A zone with daylight saving and a half-hour offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark: SparkSession):
    """Yield the Spark session with automatic broadcast joins disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def database():
    """Yield a DuckDB connection with deduplicated views of the sample business tables."""
    with duckdb.connect() as connection:
        for name in BUSINESS_TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT DISTINCT * FROM '{get_sample_data_dir('sf0.01')}/{name}.parquet'"
            )
        yield connection
