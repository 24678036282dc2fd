"""Each stream gets its input shuffled and cut into files, and is interrupted halfway."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from histolake.lake import Lake
from histolake.operators.frames import create_local_df
from histolake.plans.sql_statements import sql_statement
from histolake.session import run_concurrently
from histolake.streaming import clinical, genomics, images
from histolake.streaming.feeds import Batch, Feed
from histolake.streaming.tables import StreamTable, make_sum_merge
from tests.support import expectations
from tests.support.compare import assert_same_rows, run_sql

# Each stream's input table, the reader of its result, and what that should be.
STREAMS = {
    clinical.follow_deliveries: (
        "clinical_files",
        clinical.DELIVERY_LEDGER.read,
        expectations.daily_ledger,
    ),
    clinical.follow_cases: (
        "clinical_raw",
        clinical.CURRENT_CASES.read,
        clinical.stream_clinical_upsert,
    ),
    clinical.follow_separability: (
        "clinical_raw",
        clinical.monthly_separability,
        clinical.stream_clinical_separability,
    ),
    genomics.follow_quality: (
        "genomics_raw",
        genomics.WEEKLY_QUALITY.read,
        genomics.stream_genomics_quality,
    ),
    genomics.follow_anomalies: (
        "genomics_raw",
        genomics.ALERTS.read,
        expectations.alerts,
    ),
    images.follow_images: (
        "image_files",
        images.CATALOGUE.read,
        expectations.catalogue,
    ),
    images.follow_class_balance: (
        "images_meta",
        images.monthly_class_balance,
        images.stream_image_class_balance,
    ),
}


@pytest.fixture(scope="module")
def lakes(spark, made_up, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def interrupt_and_resume(follow):
        folder = root / follow.__name__
        table = made_up.table(STREAMS[follow][0])
        lake = Lake(spark, str(folder / "lake"))
        if follow is genomics.follow_anomalies:
            genomics.fit_alert_model(lake, Feed(f"{made_up.path}/genomics_raw.parquet"))
        (folder / "feed").mkdir(parents=True)
        feed = Feed(str(folder / "feed"), files_per_batch=1)
        first, second, third = np.array_split(
            np.random.default_rng(0).permutation(len(table)), 3
        )

        pq.write_table(table.take(first), folder / "feed" / "first.parquet")
        pq.write_table(table.take(second), folder / "feed" / "second.parquet")
        follow(lake, feed)
        # Without its commit, the second batch looks as if the job died just after writing it.
        commits = next(Path(lake.root).glob("checkpoints/*/commits"))
        (commits / "1").unlink()
        (commits / ".1.crc").unlink()
        pq.write_table(table.take(third), folder / "feed" / "third.parquet")
        follow(lake, feed)
        return lake

    runs = (partial(interrupt_and_resume, follow) for follow in STREAMS)
    return dict(zip(STREAMS, run_concurrently(spark, *runs)))


@pytest.mark.parametrize("follow", STREAMS, ids=lambda one: one.__name__)
def test_no_row_is_lost_or_repeated(follow, lakes, made_up):
    _, read, expectation = STREAMS[follow]
    sql = sql_statement(expectation)
    expected = run_sql(sql, made_up.path) if sql else expectation(made_up)
    assert_same_rows(read(lakes[follow]), expected)


def test_a_plain_reader_finds_each_patient_once(lakes):
    lake = lakes[clinical.follow_cases]
    plain = pq.read_table(lake.path("cleanse/clinical_current"))
    assert len(plain) == len(plain["id"].unique())
    assert_same_rows(plain, clinical.CURRENT_CASES.read(lake))


def test_side_tables_get_each_record_once(lakes, made_up):
    _, _, _, good, corrupt = zip(*expectations.daily_ledger(made_up))
    assert clinical.DELIVERED_RECORDS.read(
        lakes[clinical.follow_deliveries]
    ).count() == sum(good)
    assert clinical.CORRUPT_RECORDS.read(
        lakes[clinical.follow_deliveries]
    ).count() == sum(corrupt)
    without_id = pc.count(made_up.table("clinical_raw")["id"], "only_null").as_py()
    assert (
        clinical.UNIDENTIFIED_RECORDS.read(lakes[clinical.follow_cases]).count()
        == without_id
    )
    rejected = len(made_up.scanned_images) - len(made_up.valid_images)
    assert images.REJECTED_FILES.read(lakes[images.follow_images]).count() == rejected


def test_a_running_stream_picks_up_new_files_until_it_is_stopped(
    spark, lake, made_up, tmp_path
):
    table = made_up.table("image_files")
    folder = tmp_path / "feed"
    folder.mkdir()

    def deliver(number, rows):
        pq.write_table(rows, tmp_path / "draft")
        (tmp_path / "draft").rename(folder / f"{number}.parquet")

    def wait_for_batch(number):
        deadline = time.monotonic() + 300
        while not Path(
            lake.path(f"checkpoints/image_catalogue/commits/{number}")
        ).exists():
            assert not running.done() and time.monotonic() < deadline
            time.sleep(0.1)

    deliver(0, table[:1])
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            images.follow_images, lake, Feed(str(folder), interval="1 second")
        )
        try:
            wait_for_batch(0)
            deliver(1, table[1:])
            wait_for_batch(1)
            assert_same_rows(
                lake.read(images.CATALOGUE.name), expectations.catalogue(made_up)
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert running.result()["status"] == "SUCCESS"
    assert_same_rows(images.CATALOGUE.read(lake), expectations.catalogue(made_up))


def test_parts_absorb_earlier_ones_without_changing_the_table(spark, lake):
    table = StreamTable("counts", make_sum_merge("key"), fan_in=2)
    for number in [0, 1, 2, 3, 3, 4, 5]:
        counts = [("all", 10**number), (f"own {number}", 1)]
        rows = create_local_df(spark, counts, "key string, n bigint")
        table.write(Batch(lake, number, rows), rows)
    assert_same_rows(
        table.read(lake), [("all", 111_111), *((f"own {n}", 1) for n in range(6))]
    )
    opened = {Path(file).parent.name for file in table.read(lake).inputFiles()}
    assert opened == {"batch=3", "batch=5"}
    with pytest.raises(ValueError, match="checkpoint"):
        table.write(Batch(lake, 0, rows), rows)


def test_seen_keys_go_to_rocksdb_and_the_session_keeps_its_settings(spark, lakes):
    assert any(Path(lakes[genomics.follow_quality].root).rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
