import re

import pytest

from wxlake import spec
from wxlake.sources.fs import Files

CODES = ["US", "É", "A+B", "Z&Z", "a/b", "x y", "50%", None]


def test_a_failed_move_raises(spark, tmp_path):
    with pytest.raises(Exception):
        Files(spark).move(str(tmp_path / "missing"), str(tmp_path / "to" / "file"))
