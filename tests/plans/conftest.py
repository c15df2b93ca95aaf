import pytest

from signalmill.plans.crm.tables import CONSTRAINTS, CrmTables
from signalmill.sources.csv import write_csv


@pytest.fixture(scope="session")
def crm(spark, data_dir) -> CrmTables:
    return CrmTables.from_folder(spark, data_dir)


@pytest.fixture(scope="session")
def csv_dir(table, tmp_path_factory) -> str:
    """Write each CSV source table to ``<table>.csv`` and return the directory path."""
    directory = tmp_path_factory.mktemp("csv")
    for name in (*CONSTRAINTS, "property_listings", "news_articles", "tweets"):
        write_csv(table(name), str(directory / f"{name}.csv"))
    return str(directory)
