import random
import subprocess
import sys
from contextlib import suppress
from itertools import count
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundarium.schema import SECTORS
from fundarium.sources.filesystem import FileSystem
from fundarium.sources.scratch import Scratch, new_scratch_path
from fundarium.sources.store import StagedBatch, TableStore, get_load_partition
from fundarium.sources.warehouse import Warehouse, create_working_copy
from tests.support import failing_rename, settings, values


def ids(store, table="t"):
    return [row_id for (row_id,) in values(store.read(table, "id bigint"))]


def test_save_returns_row_count_and_skips_empty_input(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    assert store.save("t", spark.range(0)) == 0
    assert "t" not in store
    assert [store.save("t", spark.range(2)), store.save("t", spark.range(1))] == [2, 1]
    assert (
        store.save("t", spark.range(5).filter("id < 0").distinct(), replace=True) == 0
    )
    assert ids(store) == [0, 0, 1]


def test_replace_can_overwrite_table_it_reads_from(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("t", spark.range(4))
    store.replace("t", store.read("t").filter("id > 1"))
    assert values(spark.read.parquet(str(tmp_path / "t.parquet"))) == [(2,), (3,)]
    assert spark.read.parquet(str(tmp_path / "_replaced/*/t/all")).count() == 4


@pytest.mark.parametrize("replace", [False, True])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, replace):
    store = TableStore(spark, tmp_path)
    store.save("t", spark.range(2))
    failing_df = spark.range(100).select(
        F.when(F.col("id") == 99, F.raise_error("lost"))
        .otherwise(F.col("id"))
        .alias("id")
    )
    with pytest.raises(PySparkException):
        store.save("t", failing_df, replace)
    assert ids(store) == [0, 1]


def test_staged_rows_become_visible_to_all_readers_only_after_publish(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.save("t", spark.range(3))
    store.replace("t", spark.range(1))
    batches = store.stage(
        "t", spark.range(5, 6), get_load_partition("a/b*")
    ), store.stage("u", spark.range(2), note="two")
    assert (ids(store), "u" in store, store.note("u")) == ([0], False, None)

    store.publish(*batches)
    assert (ids(store), ids(store, "u"), store.note("u")) == ([0, 5], [0, 1], "two")
    assert values(spark.read.parquet(str(tmp_path / "t.parquet"))) == [
        (0, "@initial"),
        (5, "a/b*"),
    ]


def write_ids(path, *row_ids):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"id": row_ids}), path)


def list_visible_files(directory):
    """Return the relative paths of the non-hidden files, which are also visible to external readers."""
    files = (
        path.relative_to(directory) for path in directory.rglob("*") if path.is_file()
    )
    return sorted(
        path
        for path in files
        if not any(name.startswith(("_", ".")) for name in path.parts)
    )


LAYOUTS = {
    "one file": ["t.parquet"],
    "flat folder": ["t.parquet/old.parquet"],
    "loads": ["t.parquet/load=1/old.parquet"],
    "flat folder with loads": [
        "t.parquet/old.parquet",
        "t.added.parquet/load=1/old.parquet",
    ],
}


@pytest.mark.parametrize("killed", [False, True])
@pytest.mark.parametrize("replace", [False, True])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_failure_at_any_rename_keeps_old_rows_and_never_exposes_failed_write(
    spark, tmp_path, layout, replace, killed
):
    old_ids = [0] * len(LAYOUTS[layout])
    for fail_at in count():
        root = tmp_path / str(fail_at)
        for file in LAYOUTS[layout]:
            write_ids(root / file, 0)
        files_before = list_visible_files(root)
        with failing_rename(fail_at, killed) as failed, suppress(OSError):
            TableStore(spark, root).save("t", spark.range(5, 6), replace)
        store = TableStore(spark, root)
        if not failed:
            break
        assert ids(store) == old_ids and (
            killed or list_visible_files(root) == files_before
        )
        store.save("t", store.read("t").select((F.col("id") + 7).alias("id")), replace)
        store.recover()
        assert ids(store) == ([] if replace else old_ids) + [7] * len(old_ids)
    assert ids(store) == ([] if replace else old_ids) + [5]
    assert fail_at > 0 and (
        replace or set(files_before) < set(list_visible_files(root))
    )


@pytest.mark.parametrize("killed", [False, True])
def test_multi_table_publish_is_atomic_when_interrupted_between_renames(
    spark, tmp_path, killed
):
    def stage_batch(table, row_id, partition=None):
        write_ids(root / f"_staging/{row_id}/new.parquet", row_id)
        return StagedBatch(table, f"{store.root}/_staging/{row_id}", partition)

    def read_visible_ids():
        return [
            ids(store, name) if name in store else None for name in ("t", "u", "a/v")
        ]

    for fail_at in count():
        store = TableStore(spark, root := tmp_path / str(fail_at))
        for file in (
            "t.parquet/month=1/old.parquet",
            "t.parquet/month=2/old.parquet",
            "u.parquet",
        ):
            write_ids(root / file, 0)
        files_before = list_visible_files(root)
        batches = (
            stage_batch("t", 1, "month=2"),
            stage_batch("t", 2, "month=3"),
            stage_batch("u", 3),
            stage_batch("a/v", 4, "load=1"),
        )
        with failing_rename(fail_at, killed) as failed, suppress(OSError):
            store.publish(*batches)
        if not failed:
            break
        assert read_visible_ids() == [[0, 0], [0], None] and not store.has_load(
            "a/v", "1"
        )
        assert values(store.read_parts("t", ["month=2", "month=3"], "id bigint")) == [
            (0,)
        ]
        store.recover()
        assert list_visible_files(root) == files_before and "a/v" not in store
    assert fail_at == 7 and read_visible_ids() == [[0, 1, 2], [3], [4]]


def test_readers_see_previous_snapshot_between_renames(spark, tmp_path, monkeypatch):
    def read_then_move(fs, source, target):
        snapshots.append(ids(TableStore(spark, tmp_path)))
        original_move(fs, source, target)

    original_move, snapshots = FileSystem.move, []
    for file in LAYOUTS["flat folder with loads"]:
        write_ids(tmp_path / file, 0)
    monkeypatch.setattr(FileSystem, "move", read_then_move)
    TableStore(spark, tmp_path).replace("t", spark.range(5, 6))
    assert snapshots == [[0, 0]] * 4


def test_empty_table_is_readable_and_missing_table_raises(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.publish(
        store.stage("t", spark.range(0)), store.stage("t.csv", spark.range(0))
    )
    assert ids(store) == ids(store, "t.csv") == []
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_working_copy_reads_base_rows_and_isolates_writes(spark, folder_with, tmp_path):
    base = Warehouse(spark, folder_with(sectors=[{"sector_name": "Mills"}]))
    copy = create_working_copy(spark, base.root, tmp_path)
    copy.publish(
        copy.stage_table(
            SECTORS, base["sectors"].withColumn("sector_id", F.lit(7)), "first"
        )
    )
    assert values(Warehouse(spark, tmp_path)["sectors"], "sector_id") == [(1,), (7,)]
    assert spark.read.parquet(str(tmp_path / "sectors.added.parquet")).count() == 1

    copy.replace_tables({"sectors": copy["sectors"].filter("sector_id = 7")})
    assert (
        values(copy["sectors"], "sector_id"),
        values(base["sectors"], "sector_id"),
    ) == ([(7,)], [(1,)])


def test_csv_table_round_trips_arbitrary_text(spark, tmp_path):
    # Synthetic strings chosen to stress CSV quoting, escaping and encoding.
    rng = random.Random(5)
    texts = [
        "".join(
            rng.choices(
                'a,"\r\n \t\\#é😀\x00\x1f\N{BYTE ORDER MARK}', k=rng.randrange(6)
            )
        )
        for _ in range(3000)
    ]
    rows = [(text, text[::-1]) for text in (*texts, "left", "x" * 100_000)] + [
        ("left", "right")
    ]
    store = TableStore(spark, tmp_path)
    store.replace("t.csv", spark.createDataFrame(rows, "left string, right string"))
    assert values(
        store.read("t.csv", "left string, right string").fillna("")
    ) == sorted(rows)


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "other").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), Scratch(
            spark
        ) as scratch:
            assert scratch.keep(spark.range(3)).count() == 3
            assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_unclosed_scratch_dir_is_deleted_on_application_exit(tmp_path, pytestconfig):
    (tmp_path / "other").mkdir()
    script = (
        "import os, sys\n"
        "from fundarium.session import build_session\n"
        "from fundarium.sources.scratch import Scratch\n"
        "Scratch(build_session('local[1]', {'spark.checkpoint.dir': sys.argv[1]}))\n"
        "print(os.listdir(sys.argv[1]))"
    )
    command = [sys.executable, "-c", script, tmp_path]
    result = subprocess.run(
        command, cwd=pytestconfig.rootpath, capture_output=True, text=True, check=True
    )
    assert (
        "scratch-" in result.stdout
        and not any(tmp_path.glob("scratch-*"))
        and (tmp_path / "other").exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "scratch")
