import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers import the package too, from whatever folder the tests run.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from ticketlens.session import build_session

    scratch = tempfile.mkdtemp(prefix="ticketlens-tests-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=4, app_name="ticketlens-tests",
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="ticketlens-case-", dir="/tmp")
