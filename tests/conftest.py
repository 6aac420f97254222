from __future__ import annotations

import uuid

import pytest
from pyspark.sql import DataFrame

from stocktide.sources import scratch
from stocktide.sources.bronze_area import BronzeArea
from stocktide.sources.lake import Lake
from stocktide.sources.location import Location
from stocktide.sources.schemas import LAKE_TABLES
from tests.support import SHOP_TABLES, DataFolders, local_spark, table, write_csv


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    with local_spark(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture(scope="session")
def data(spark, tmp_path_factory) -> DataFolders:
    return DataFolders.build(spark, tmp_path_factory.mktemp("tables"))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def working_folder(folder, monkeypatch) -> Location:
    """Patch the shared scratch folder so that tests listing its contents are isolated from other jobs."""
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: folder / "work")
    return folder / "work"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def area(lake) -> BronzeArea:
    return BronzeArea(lake.bronze)


@pytest.fixture
def shop(spark) -> dict[str, DataFrame]:
    """The sample shop's four source tables, keyed by lake table name."""
    return {
        name: table(spark, LAKE_TABLES[name].source_name, rows)
        for name, rows in SHOP_TABLES.items()
    }


@pytest.fixture
def exports(spark, tmp_path) -> Location:
    """A folder with the sample shop's four CSV exports."""
    for name, rows in SHOP_TABLES.items():
        write_csv(
            tmp_path / "exports" / f"{name}.csv", [LAKE_TABLES[name].columns, *rows]
        )
    return Location(spark, str(tmp_path / "exports"))


@pytest.fixture
def jdbc_url(spark) -> str:
    """JDBC URL of an empty in-memory Derby database embedded in the Spark JVM. Needs no server or open port."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:shop{uuid.uuid4().hex};create=true"
