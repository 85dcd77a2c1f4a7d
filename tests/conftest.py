import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

SHOP_TABLES = (
    "shop_order", "order_positions", "products", "articles", "stock",
    "brand_labels", "sizes", "colors", "shoppers", "addresses",
)


def data_root() -> Path:
    """Folder holding the scale folders; must be given by TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("storelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")
