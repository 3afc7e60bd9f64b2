import itertools

import pytest

from clickloom import build_session
from clickloom.sources.schemas import get_schema_ddl
from clickloom.sources.scratch import materialize
from tests.messy_data import MessyDataGenerator
from tests.support import to_arrow_table, write_tables

# Tests run many tiny queries, for which the optimizing JIT compiler costs more than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def messy_rows():
    return MessyDataGenerator(1).tables()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy_rows):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path):
    """Return a function that writes input tables to a new directory. Omitted tables are empty."""
    dir_counter = itertools.count()
    return lambda **tables: write_tables(
        tmp_path / f"shop-{next(dir_counter)}", **tables
    )


@pytest.fixture
def table(spark):
    """Return a function that builds a DataFrame with the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(
        to_arrow_table(name, rows), get_schema_ddl(name)
    )


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs an action and measures its shuffle write size in bytes."""
    return meter(spark, "totalShuffleWrite")


@pytest.fixture
def scanned_bytes(spark):
    """Return a function that runs an action and measures the bytes read from files and caches."""
    return meter(spark, "totalInputBytes")


def meter(spark, metric_name):
    jvm_context = spark.sparkContext._jsc.sc()

    def read_metric():
        jvm_context.listenerBus().waitUntilEmpty()
        return getattr(
            jvm_context.statusStore().executorSummary("driver"), metric_name
        )()

    def measure(action):
        baseline = read_metric()
        action()
        return read_metric() - baseline

    return measure


@pytest.fixture
def materialized_rows(monkeypatch):
    """Return a function that tracks row counts of DataFrames materialized by the given modules."""

    def track_row_counts(*modules):
        row_counts = []

        def materialize_and_count(df):
            materialized_df = materialize(df)
            row_counts.append(materialized_df.count())
            return materialized_df

        for module in modules:
            monkeypatch.setattr(module, "materialize", materialize_and_count)
        return row_counts

    return track_row_counts
