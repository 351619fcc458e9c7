import heapq
import math
import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import deadlines
from ledgerloom.llm.mixing import (
    mix_sources,
    smoothed_weights,
    to_integer_shares,
    with_file_order_index,
)
from ledgerloom.llm.queries import source_schedule
from ledgerloom.session import create_local_df, create_isolated_session
from tests.llm.corpus import get_physical_plan, with_conflicting_columns


def create_source_documents(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs_df = create_local_df(spark, enumerate(sources), "doc_id long, source string")
    return with_conflicting_columns(
        docs_df, "position", "Slot", "rank", "size", "_part"
    )


def collect_mixed_rows(mixed_df) -> list:
    rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(len(rows)))
    return rows


def naive_slot_schedule(weights: dict, n_slots: int) -> list:
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        released = [
            source
            for source in sorted(weights)
            if math.floor(block_counts[source] / weights[source]) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda source: math.ceil(
                    (block_counts[source] + 1) / weights[source]
                ),
            )
        )
        block_counts[schedule[-1]] += 1
    return schedule


def queue_based_slot_schedule(shares: dict, n_slots: int) -> list:
    """Return (source, release, deadline) for each slot. Scales to more sources than `naive_slot_schedule`."""
    total = sum(shares.values())
    pending = sorted((0, source, 0) for source in shares)
    ready = []
    schedule = []
    for slot in range(n_slots):
        while pending and pending[0][0] <= slot:
            release, source, block = heapq.heappop(pending)
            heapq.heappush(
                ready,
                (
                    math.ceil(Fraction((block + 1) * total, shares[source])),
                    source,
                    block,
                    release,
                ),
            )
        deadline, source, block, release = heapq.heappop(ready)
        heapq.heappush(
            pending, ((block + 1) * total // shares[source], source, block + 1)
        )
        schedule.append((source, release, deadline))
    return schedule


@pytest.mark.parametrize("block_size", [1, 3])
def test_schedule_is_earliest_deadline_first_and_within_one_block_of_target(
    unmerged_spark, block_size
):
    # Sorting by deadline alone would start with a long run of the highest-weight source.
    shares = {"heavy": 13, "mid": 4, **{f"light{i}": 1 for i in range(9)}}
    sizes = {**dict.fromkeys(shares, 11), "heavy": 400}
    weights = {source: Fraction(share, 26) for source, share in shares.items()}
    rows = collect_mixed_rows(
        mix_sources(create_source_documents(unmerged_spark, sizes), shares, block_size)
    )

    blocks = rows[::block_size]
    block_counts = Counter()
    assert [row.source for row in blocks] == naive_slot_schedule(weights, len(blocks))
    for slot, row in enumerate(blocks):
        assert (
            row.block == block_counts[row.source] and row.release <= slot < row.deadline
        )
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )

    doc_counts = Counter()
    for row in rows:
        assert (row.source, row.epoch, row.size) == (
            blocks[row.slot].source,
            doc_counts[row.doc_id],
            "extra",
        )
        doc_counts[row.doc_id] += 1
    assert len(doc_counts) == sum(sizes.values()) and rows[-1].epoch == 0


@pytest.mark.parametrize("n_large, n_lone", [(60_000, 1), (3000, 10_050)])
def test_single_document_sources_keep_their_weight(spark, n_large, n_lone):
    singleton_sources = [f"lone{i}" for i in range(n_lone)]
    rows = collect_mixed_rows(
        mix_sources(
            create_source_documents(
                spark, {"web": n_large, **dict.fromkeys(singleton_sources, 1)}
            )
        )
    )
    shares = {"web": n_large, **dict.fromkeys(singleton_sources, 4)}
    assert Counter(row.source for row in rows) == shares
    assert [
        (row.source, row.release, row.deadline) for row in rows
    ] == queue_based_slot_schedule(shares, len(rows))


def test_window_boundaries_do_not_affect_order(unmerged_spark, monkeypatch):
    monkeypatch.setattr(deadlines, "FIRST_LEVELS", 3)
    monkeypatch.setattr(deadlines, "FURTHER_LEVELS", 3)
    rng = random.Random(2)
    shares = {f"s{i}": int(10 ** rng.uniform(11, 16)) for i in range(40)}
    rows = collect_mixed_rows(
        mix_sources(
            create_source_documents(unmerged_spark, dict.fromkeys(shares, 600)),
            shares,
            repeat=False,
        )
    )
    assert [
        (row.source, row.release, row.deadline) for row in rows
    ] == queue_based_slot_schedule(shares, len(rows))
    assert all(
        row.release <= row.slot < row.deadline and row.epoch == 0 for row in rows
    )
    assert max(Counter(row.source for row in rows).values()) == 600


def test_defaults_to_unrounded_smoothed_weights(spark):
    sizes = {"a": 300, "b": 70, None: 1}
    targets = smoothed_weights(sizes)
    actual = {
        row.source: row.weight
        for row in collect_mixed_rows(
            mix_sources(create_source_documents(spark, sizes))
        )
    }
    assert actual == pytest.approx(
        {source: weight / sum(targets.values()) for source, weight in targets.items()},
        rel=1e-12,
    )


def test_without_repeat_stream_ends_when_a_source_is_exhausted(spark):
    docs_df = create_source_documents(spark, {"a": 100, "b": 5, "unwanted": 9})
    rows = collect_mixed_rows(
        mix_sources(
            docs_df, {"a": 0.75, "b": 0.25, "absent": 3}, block_size=2, repeat=False
        )
    )
    assert Counter(row.source for row in rows) == {"a": 18, "b": 5}
    assert len({row.doc_id for row in rows}) == 23


def test_order_depends_on_seed_not_partitioning(spark, unmerged_spark):
    def get_doc_order(docs_df, seed):
        return [
            row.doc_id for row in collect_mixed_rows(mix_sources(docs_df, seed=seed))
        ]

    sizes = {"a": 90, "b": 20, None: 7}
    assert get_doc_order(create_source_documents(spark, sizes), 1) == get_doc_order(
        create_source_documents(unmerged_spark, sizes).repartition(5), 1
    )
    assert get_doc_order(create_source_documents(spark, sizes), 1) != get_doc_order(
        create_source_documents(spark, sizes), 2
    )


def test_preserves_nulls_duplicates_and_edge_case_texts(spark):
    rows = [
        (None, None, None),
        (1, None, ""),
        (2, "é'\"", "x" * 3_000_000),
        (2, "é'\"", "x" * 3_000_000),
    ]
    mixed_rows = collect_mixed_rows(
        mix_sources(
            create_local_df(spark, rows, "doc_id long, source string, text string")
        )
    )
    assert Counter(row[:3] for row in mixed_rows) == Counter(rows)
    assert [row.source for row in mixed_rows] == [None, "é'\"", None, "é'\""]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_source_documents(spark, {})).collect() == []


def test_weight_smoothing_and_integer_share_conversion():
    assert smoothed_weights({"large": 10_000, "mid": 2500, "tiny": 1}, 0.5) == {
        "large": 10_000,
        "mid": 5000,
        "tiny": 4,
    }
    assert to_integer_shares({"a": 0.6, "b": 0.4, "c": 0}) == {"a": 3, "b": 2}
    assert to_integer_shares({"a": 1.0, "b": 1e-9}) == {"a": 10**9, "b": 1}
    with pytest.raises(ValueError):
        to_integer_shares({"a": -1})


def test_file_order_index_restores_write_order(unmerged_spark, tmp_path):
    df = unmerged_spark.range(5000).selectExpr(
        "id", "repeat(md5(string(id)), int(id / 1000)) AS padding"
    )
    df.orderBy("id").write.option("parquet.block.size", 4096).parquet(
        str(tmp_path / "stream")
    )
    small_split_session = create_isolated_session(
        unmerged_spark, {"spark.sql.files.maxPartitionBytes": "10k"}
    )
    for session in (unmerged_spark, small_split_session):
        indexed_rows = with_file_order_index(
            session.read.parquet(str(tmp_path / "stream"))
        ).collect()
        assert len(indexed_rows) == 5000 and all(
            row.id == row.position for row in indexed_rows
        )


def test_part_files_sort_numerically_beyond_zero_padding(spark, tmp_path):
    part_numbers = [
        (9, 0),
        (10_001, 0),
        (99_999, 101),
        (99_999, 999),
        (99_999, 1000),
        (100_000, 0),
        (1_000_000, 0),
    ]
    for position, (task_id, file_id) in enumerate(part_numbers):
        pq.write_table(
            pa.table({"id": [position]}),
            tmp_path / f"part-{task_id:05d}-1f-c123-c{file_id:03d}.snappy.parquet",
        )
    indexed_df = with_file_order_index(spark.read.parquet(str(tmp_path)))
    assert [row.id for row in collect_mixed_rows(indexed_df)] == list(
        range(len(part_numbers))
    )


def test_stored_documents_are_scheduled_without_python_udfs(spark, folder, stored):
    schedule_df = source_schedule(spark, folder)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian", get_physical_plan(schedule_df)
    )
    assert {row.doc_id for row in collect_mixed_rows(schedule_df)} == {
        doc["doc_id"] for doc in stored
    }
