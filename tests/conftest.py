import os
from pathlib import Path

import pytest

from clearwell.session import build_session
from clearwell.storage.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large UTC offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory):
    """Return the input folders for the realistic, edge-case, skewed and empty datasets."""
    edge_case_tables = samples.generate_edge_case_tables(seed=7)
    datasets = {
        "awkward": edge_case_tables,
        "skewed": samples.generate_skewed_tables(seed=8),
        "empty": dict.fromkeys(edge_case_tables, []),
    }
    root = tmp_path_factory.mktemp("tables")
    for dataset, tables in datasets.items():
        for name, rows in tables.items():
            samples.write_table(root / dataset / f"{name}.parquet", name, rows)
    return {"realistic": str(data_root / "sf0.01")} | {
        name: str(root / name) for name in datasets
    }
