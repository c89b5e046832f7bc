import os
import tempfile

import duckdb
import pytest

from feedscope.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(4, 8, checkpoint_dir=scratch, app_name="feedscope-tests")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("post_archive", "negative_words", "profile_lines", "feed_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())


def sql_rows(con, sql):
    return sorted(repr(tuple(norm(x) for x in r)) for r in con.execute(sql).fetchall())
