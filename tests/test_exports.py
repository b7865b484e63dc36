"""Tests for overwriting an export with a new version."""

import pytest

from hazeline.sources.exports import read_result_csv, write_result_csv
from hazeline.sources.paths import StoragePath
from tests.compare import assert_same_rows
from tests.stops import stopped_at


@pytest.mark.parametrize(
    "moved", ["/edition=", "/_draft-"], ids=["the old edition", "the new edition"]
)
def test_failed_move_preserves_previous_version(spark, tmp_path, moved):
    write_result_csv(spark.range(1), str(tmp_path))
    with stopped_at(StoragePath, "move_to", lambda source, _: moved in str(source)):
        write_result_csv(spark.range(5, 7), str(tmp_path))
    assert_same_rows(read_result_csv(spark, str(tmp_path), ["id"]), [("0",)])
    assert not list(tmp_path.glob("_draft-*"))
