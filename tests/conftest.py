import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))  # for Python workers


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from shoreline.session import build_session
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session("shoreline-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "2000",  # plan checks read whole filter lists
        "spark.shoreline.warehouse": warehouse,
        "spark.sql.warehouse.dir": warehouse,
        "spark.checkpoint.dir": os.path.join(warehouse, "_checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
