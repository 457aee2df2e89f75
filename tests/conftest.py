import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from turnstile.session import build_session

    session = build_session("local[4]", "turnstile-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def sample_dirs(root: Path) -> list[str]:
    """The smallest sample folder, plus the folder of odd rows when present beside it."""
    out = [str(root / "sf0.001")]
    if (root / "odd").is_dir():
        out.append(str(root / "odd"))
    return out
