import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from reelrank.session import local_session

    session = local_session(4, app_name="reelrank-tests", conf={"spark.sql.shuffle.partitions": "8"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def warehouse(spark, tmp_path):
    from reelrank.sources.warehouse import Warehouse

    return Warehouse(spark, str(tmp_path / "warehouse"))
