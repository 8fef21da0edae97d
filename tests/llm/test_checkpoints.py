"""Test that cleanup deletes temporary checkpoints and leaves other data intact."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from hashmark.llm.checkpoints import Interim, written
from hashmark.sources.folders import Folder


def test_deletes_temporary_checkpoints_on_context_exit(spark):
    with Interim() as interim:
        temp_df = interim.written(spark.range(5), "copy")
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        persistent_df = written(temp_df, "lasting")
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and persistent_df.count() == 5


def test_release_rejects_non_temporary_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).release()
    assert tmp_path.exists()
