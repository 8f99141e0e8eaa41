import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small dirty copy 'odd')."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from audiencekit.session import build_session

    session = build_session("local[8]", shuffle_partitions=8, app="audiencekit-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="audiencekit-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def pricing_code(spark, tables_dir) -> str:
    """The code of a pricing voucher in the tables, which new vouchers link to."""
    vouchers = spark.read.parquet(f"{tables_dir}/vouchers.parquet")
    return vouchers.filter("code like 'PRICE-%'").agg({"code": "min"}).first()[0]
