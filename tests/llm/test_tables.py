from pathlib import Path

import pytest

from strata.llm.tables import stored, stored_alone
from strata.session import checkpoint_root


def _folders(spark, purpose):
    root = Path(checkpoint_root(spark).removeprefix("file://")) / "strata" / purpose
    return len(list(root.glob("*"))) if root.exists() else 0


def test_only_tables_stored_on_the_way_are_deleted(spark):
    before = stored(spark.range(5), "tables_before")

    def build():
        step = stored(before.where("id > 0"), "tables_step")
        inner = stored_alone(lambda: stored(step.where("id > 1"), "tables_inner_step"), "tables_inner")
        return inner.join(step, "id")

    result = stored_alone(build, "tables_result")
    assert sorted(r.id for r in result.collect()) == [2, 3, 4]
    assert before.count() == 5
    left = {name: _folders(spark, f"tables_{name}") for name in ("before", "step", "inner_step", "inner", "result")}
    assert left == {"before": 1, "step": 0, "inner_step": 0, "inner": 0, "result": 1}


def test_a_failed_build_leaves_its_tables_and_ends_their_record(spark):
    def build():
        stored(spark.range(1), "tables_failed")
        raise ValueError("no result")

    with pytest.raises(ValueError, match="no result"):
        stored_alone(build, "tables_never")
    assert _folders(spark, "tables_failed") == 1
    assert stored_alone(lambda: spark.range(3), "tables_next").count() == 3
    assert _folders(spark, "tables_failed") == 1
