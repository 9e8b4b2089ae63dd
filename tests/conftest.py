import os
import tempfile

import pytest

from featurelab.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="featurelab-tests", shuffle_partitions=4)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="featurelab-test-ckpt-"))
    s.conf.set("featurelab.output.dir", tempfile.mkdtemp(prefix="featurelab-test-out-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    import glob

    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(small_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con
