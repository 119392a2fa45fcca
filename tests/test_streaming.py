"""Tests for the streaming jobs, with a restart and batch replay after each delivery. All pages are synthetic."""

import math
import os
import shutil

import pytest
from filmframe.schemas import INPUT_TABLES
from filmframe.streaming.batches import BatchTable, read_file_stream
from filmframe.streaming.collection import FrontierStream, TitleStream
from filmframe.streaming.monitoring import LatestRatingsStream, ProgressStream
from tests import page_model
from tests.support import (
    collect_by_key,
    make_input_df,
    make_page_fetch,
    read_rows,
    read_title_ids,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Land rows and run a job on them. ``simulate_crash`` deletes the last commit so a restart replays the batch."""

    def run_job(job, table_name, rows, simulate_crash=True):
        landing_dir = str(tmp_path / "landing")
        make_input_df(spark, table_name, rows).repartition(2).write.mode(
            "append"
        ).parquet(landing_dir)
        job.start(
            read_file_stream(spark, landing_dir, INPUT_TABLES[table_name])
        ).awaitTermination()
        if simulate_crash:
            commit_file = max(tmp_path.glob("output/_checkpoints/*/commits/[0-9]*"))
            commit_file.unlink()
            commit_file.with_name(f".{commit_file.name}.crc").unlink()

    return run_job


def _make_known_title_dfs(spark, frontier_ids, completed_ids):
    return (
        make_input_df(
            spark,
            "title_frontier",
            [
                {"seq": seq, "title_id": title_id}
                for seq, title_id in enumerate(frontier_ids, 1)
            ],
        ),
        make_input_df(
            spark,
            "titles_raw",
            [
                {"row_id": row_id, "title_id": title_id}
                for row_id, title_id in enumerate(completed_ids)
            ],
        ),
    )


def _make_listing_fetch(page_id, *title_ids, status=200):
    return make_page_fetch(
        page_id,
        None,
        "",
        "".join(f'<a href="/title/{title_id}/"></a>' for title_id in title_ids),
        status,
    )


def test_replayed_batch_overwrites_its_own_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), spark.range(0).schema)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        assert (
            table.write(spark.range(2 * batch_id, 2 * batch_id + 2), batch_id).count()
            == 2
        )
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]


def _corrupt_parquet_files(*folders):
    """Zero out Parquet files so later scans fail, preserving sizes and timestamps so file listings are unchanged."""
    for file in (file for folder in folders for file in folder.rglob("part-*.parquet")):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_restart_uses_updated_static_tables(spark, output, deliver):
    pages = [
        make_page_fetch(n, f"tt{n // 4}", kind)
        for n, kind in enumerate(["main", "credits", "guide", "technical"] * 3)
    ]
    deliver(
        TitleStream(spark, output, *_make_known_title_dfs(spark, ["tt0", "tt2"], [])),
        "title_pages",
        pages[:-1],
    )
    job = TitleStream(
        spark, output, *_make_known_title_dfs(spark, ["tt0", "tt1", "tt2"], ["tt2"])
    )
    deliver(job, "title_pages", pages[-1:])
    assert sorted(row.title_id for row in job.records.read().collect()) == [
        "tt0",
        "tt1",
    ]


def test_new_titles_are_added_to_frontier_exactly_once(spark, output, deliver):
    job = FrontierStream(
        spark, output, _make_known_title_dfs(spark, ["tt1", "tt1"], [])[0]
    )
    deliver(
        job,
        "listing_pages",
        [
            _make_listing_fetch(2, "tt3", "tt2"),
            _make_listing_fetch(1, "tt1", "tt2", "tt2"),
        ]
        * 2,
    )
    deliver(
        job,
        "listing_pages",
        [
            _make_listing_fetch(3, "tt5", status=503),
            _make_listing_fetch(4, "tt2", "tt4"),
        ],
    )
    assert sorted(job.discovered.read().collect()) == [
        (3, "tt2", 1, 2),
        (4, "tt3", 2, 1),
        (5, "tt4", 4, 2),
    ]


def test_titles_are_assembled_from_first_successful_fetches_across_restarts(
    spark, tiny_dir, output, deliver
):
    fetches = sorted(
        read_rows(tiny_dir, "title_pages"), key=lambda fetch: fetch["page_id"]
    )
    first_batch = fetches[: len(fetches) // 2]
    second_batch = fetches[len(fetches) // 2 :]
    first_batch += [
        make_page_fetch(-5, "tt1", "main", status=None),
        make_page_fetch(-4, "tt1", "main", page_model.make_rating_page("1.0")),
        make_page_fetch(-3, "tt1", "guide", status=404),
        make_page_fetch(-2, "tt1", "credits"),
    ]
    second_batch += [
        make_page_fetch(10**6, "tt1", "main", page_model.make_rating_page("2.0")),
        make_page_fetch(10**6 + 1, "tt1", "technical"),
    ]
    frontier_ids = read_title_ids(tiny_dir, "title_frontier")
    completed_ids = read_title_ids(tiny_dir, "titles_raw")
    job = TitleStream(
        spark,
        output,
        *_make_known_title_dfs(spark, [*frontier_ids, "tt1"], completed_ids),
    )
    deliver(job, "title_pages", first_batch)
    deliver(job, "title_pages", second_batch)
    deliver(job, "title_pages", first_batch + second_batch)

    records = collect_by_key(job.records.read(), "title_id")
    successful_fetches = page_model.group_successful_fetches(first_batch + second_batch)
    assert set(records) == {
        title_id
        for title_id in [*frontier_ids, "tt1"]
        if title_id not in completed_ids and len(successful_fetches[title_id]) == 4
    }
    assert len(records) > 1 and records["tt1"]["rating"] == "1.0"
    for title_id, record in records.items():
        earliest_fetches = [
            min(page_fetches, key=lambda fetch: fetch["page_id"])
            for page_fetches in successful_fetches[title_id].values()
        ]
        page_model.assert_record_matches_fetches(record, earliest_fetches)
        assert record["completed_page_id"] == max(
            fetch["page_id"] for fetch in earliest_fetches
        )


def test_late_arriving_page_does_not_overwrite_newer_rating(spark, output, deliver):
    def make_rating_fetch(page_id, title_id, rating, minute, status=200):
        return make_page_fetch(
            page_id,
            title_id,
            "main",
            page_model.make_rating_page(rating, votes=page_id),
            status,
            minute,
        )

    job = LatestRatingsStream(spark, output)
    deliver(
        job,
        "title_pages",
        [
            make_rating_fetch(1, "tt1", "5.0", 50),
            make_rating_fetch(2, "tt2", "6.0", 10),
            make_rating_fetch(3, "tt3", "7.0", 10),
        ],
    )
    late_fetches = [
        make_rating_fetch(4, "tt1", "1.0", 5),
        make_rating_fetch(5, "tt2", "6.5", 10),
    ]
    late_fetches += [
        make_rating_fetch(6, "tt3", "tbd", 90),
        make_rating_fetch(7, "tt4", "8", 1, status=500),
    ]
    deliver(job, "title_pages", late_fetches * 2)
    deliver(job, "title_pages", [make_rating_fetch(0, "tt5", "9", 0)])
    assert [row[:4] for row in sorted(job.ratings.read().collect())] == [
        ("tt1", 1, 5.0, 1),
        ("tt2", 5, 6.5, 5),
        ("tt3", 3, 7.0, 3),
        ("tt5", 0, 9.0, None),
    ]


def test_progress_is_published_after_each_batch(spark, output, deliver):
    job = ProgressStream(
        spark,
        output,
        *_make_known_title_dfs(
            spark, ["tt1", "tt2", "tt2", "tt3", "tt4"], ["tt1", "tt9"]
        ),
    )
    initial_fetches = [
        make_page_fetch(1, "tt1", "main"),
        make_page_fetch(2, "tt2", "main", status=404),
        make_page_fetch(3, "tt3", "main", status=None),
    ]
    deliver(
        job,
        "title_pages",
        [
            *initial_fetches,
            make_page_fetch(4, "tt4", "quotes"),
            make_page_fetch(5, "tt8", "main"),
        ],
    )
    assert dict(job.counts.read().collect()) == {
        "done": 1,
        "ready": 0,
        "partial": 1,
        "waiting": 2,
    }
    remaining_fetches = [
        make_page_fetch(6, "tt2", "guide"),
        make_page_fetch(7, "tt2", "credits"),
        make_page_fetch(8, "tt2", "technical"),
    ]
    deliver(job, "title_pages", initial_fetches + remaining_fetches)
    assert dict(job.counts.read().collect()) == {
        "done": 1,
        "ready": 1,
        "partial": 0,
        "waiting": 2,
    }
    deliver(
        job, "title_pages", [*remaining_fetches, make_page_fetch(9, "tt3", "guide")]
    )
    assert dict(job.counts.read().collect()) == {
        "done": 1,
        "ready": 1,
        "partial": 1,
        "waiting": 1,
    }


def test_stream_uses_rocksdb_state_store_and_rejects_reset_checkpoint(
    spark, tmp_path, output, deliver
):
    job = LatestRatingsStream(spark, output)
    checkpoint_dir = tmp_path / "output/_checkpoints/latest_ratings"
    deliver(
        job,
        "title_pages",
        [make_page_fetch(1, "tt1", "main", page_model.make_rating_page("5.0"))],
        simulate_crash=False,
    )
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets/0").read_text()
    shutil.rmtree(checkpoint_dir)
    with pytest.raises(RuntimeError, match="did not write these tables"):
        deliver(
            job,
            "title_pages",
            [make_page_fetch(2, "tt2", "main", page_model.make_rating_page("6.0"))],
        )
