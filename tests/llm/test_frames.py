import subprocess
import sys
from pathlib import Path

import pytest

from hearthroll.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    distilled,
    lean_disk,
    broadcast_model,
)
from hearthroll.llm.spans import merge_spans
from hearthroll.llm.toxicity import ToxicityModel
from hearthroll.scale.scratch import materialize
from tests.llm.corpus import collect_multiset


def test_broadcast_model_unpickles_without_package_installed(spark, tmp_path):
    pickled_model = Path(broadcast_model(spark, ToxicityModel())._path).read_bytes()
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer).assess(pyarrow.array(['some text']))"
    subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_model,
        cwd=tmp_path,
        check=True,
    )


def test_distilled_removes_intermediate_tables_and_restores_conf(spark):
    @distilled
    def transform_ids(df, expr):
        return materialize(df, "halfway").selectExpr(f"{expr} AS id")

    original_conf = [spark.conf.get(key) for key in SHUFFLE_CLEANUP_CONF]
    assert collect_multiset(transform_ids(spark.range(2), "2 * id"), "id") == {
        (0,): 1,
        (2,): 1,
    }
    with pytest.raises(Exception, match="stopped"):
        transform_ids(spark.range(2), "int(raise_error('stopped'))")
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("halfway-*"))
    assert [spark.conf.get(key) for key in SHUFFLE_CLEANUP_CONF] == original_conf


def test_lean_disk_compression_applies_only_to_materialized_tables(spark, tmp_path):
    with lean_disk(spark):
        assert (
            materialize(spark.range(1), "own").inputFiles()[0].endswith(".zstd.parquet")
        )
        spark.range(1).write.parquet(str(tmp_path / "other"))
    assert list(tmp_path.glob("other/*.snappy.parquet"))


def test_spans_merge_across_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        (1, 7, 0, 10),
        (1, 7, 2, 3),
        (1, 7, 4, 5),
        (1, 7, 10, 12),
        (1, 7, 13, 14),
        (None, 8, 0, 1),
        (None, 8, 0, 1),
    ]
    merged_df = merge_spans(
        spark.createDataFrame(rows, "doc_id long, doc_key long, start int, end int")
    )
    assert collect_multiset(merged_df, "doc_id", "spans") == {
        (1, ((0, 12), (13, 14))): 1,
        (None, ((0, 1),)): 1,
    }
