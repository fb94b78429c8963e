from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelstrata.llm.sharding import interleave, write_shards
from tests.helpers import assert_same_rows, get_executed_plan, make_df, settings
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, text string"
SOURCES = ["web"] * 1500 + ["books"] * 700 + [None] * 200 + ["code"] * 97 + ["rare"] * 3
ROWS = [(doc_id, source, None) for doc_id, source in enumerate(SOURCES)]


def assert_shards_balanced_and_contiguous(sharded_rows, num_shards):
    slots_per_shard = [
        sorted(row.slot for row in sharded_rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_per_shard)) == len(sharded_rows)
    assert all(slots == list(range(len(slots))) for slots in slots_per_shard)
    assert max(map(len, slots_per_shard)) - min(map(len, slots_per_shard)) <= 1


def test_shards_and_windows_preserve_source_proportions(spark):
    sharded_rows = sorted(
        interleave(make_df(spark, SCHEMA, ROWS), 7).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert_shards_balanced_and_contiguous(sharded_rows, 7)
    shards = [[row for row in sharded_rows if row.shard == shard] for shard in range(7)]
    for window in [
        *shards,
        *(sharded_rows[start : start + 50] for start in range(0, 2450, 31)),
    ]:
        counts = Counter(row.source for row in window)
        assert all(
            abs(counts[source] - total * len(window) / len(ROWS)) < 3
            for source, total in Counter(SOURCES).items()
        )
    web_doc_ids = [row.doc_id for row in sharded_rows if row.source == "web"]
    assert (
        600
        < sum(a < b for a, b in zip(web_doc_ids, web_doc_ids[1:], strict=False))
        < 900
    )


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    docs = make_df(spark, SCHEMA, ROWS)
    baseline = list(map(tuple, interleave(docs, 5).collect()))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_same_rows(interleave(docs.repartition(11), 5), baseline)
    assert (
        len(set(map(tuple, interleave(docs, 5, seed=1).collect())) & set(baseline)) < 50
    )


def test_assigns_all_edge_case_rows_and_preserves_input_columns(spark):
    rows = (
        [(None, "web", text) for text in EDGE_CASE_TEXTS]
        + [(1, None, "twice")] * 2
        + [(1, None, "other")]
    )
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, rows),
        "row",
        "cell",
        "position",
        "total",
        "Shard",
        "slot",
    )
    result_df = interleave(docs, 40)
    sharded_rows = result_df.collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 40)
    assert Counter(row[:3] for row in sharded_rows) == Counter(rows)
    assert {
        (row.row, row.cell, row.position, row["odd.name"]) for row in sharded_rows
    } == {("mine",) * 4}
    assert len(result_df.columns) == len(docs.columns)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert interleave(make_df(spark, SCHEMA, []), 4).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        interleave(make_df(spark, SCHEMA, []), 0)


def test_plan_has_no_python_udfs_or_cross_joins(spark):
    plan = get_executed_plan(
        interleave(spark.range(100).selectExpr("id as doc_id", "id % 3 as source"), 4)
    )
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(interleave(make_df(spark, SCHEMA, ROWS), 4), str(tmp_path / "shards"))
    for shard in range(4):
        part_files = sorted((tmp_path / f"shards/shard={shard}").glob("part-*"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(625))
