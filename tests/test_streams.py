"""Tests that streams match batch results regardless of batching, order, duplicates or restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerframe.operators.cascade.report import union_rows_with_ids
from ledgerframe.operators.undo import (
    flag_undone,
    get_timestamped_deletes,
    get_timestamped_restores,
    find_undo_pairs,
)
from ledgerframe.plans import streams_sql
from ledgerframe.plans.estate import BATCH_RUN, LINKED_AUDITED_TABLES, OWNER
from ledgerframe.sources.store import TableStore
from ledgerframe.streaming import loans, requests, shares
from ledgerframe.streaming.runner import FileFeed
from tests.small_estate import make_request
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_multiset,
    collect_by_key,
    make_intake_message,
    table,
    write_database,
)


def marked_rows(store):
    marked_tables = {
        name: store[name].where(BATCH_RUN.is_marked()) for name in LINKED_AUDITED_TABLES
    }
    return union_rows_with_ids(marked_tables, "deleted_at")


def judged_recharges(store):
    recharges_df = store[shares.ACCEPTED_RECHARGES].union(
        store[shares.QUARANTINED_RECHARGES]
    )
    return recharges_df.select("recharge_id", "amount", "verdict", "quarantined")


# Maps each stream's SQL statement name to (feed table, start function, result reader).
STREAMS = {
    "STREAM_SOFT_DELETE": (
        "work_requests",
        partial(requests.apply_soft_deletes, owner=OWNER, audit=BATCH_RUN),
        marked_rows,
    ),
    "STREAM_LOAN_INTAKE": (
        "loan_intake",
        loans.keep_contracts,
        lambda store: store[loans.CURRENT_CONTRACTS].drop("sent_at"),
    ),
    "STREAM_PLAN_CASH_FLOW": (
        "loan_intake",
        loans.keep_cash_forecast,
        itemgetter(loans.FORECAST),
    ),
    "STREAM_REPRICING": ("rate_changes", loans.quote_reviews, itemgetter(loans.QUOTES)),
    "STREAM_SHARE_RESIDUALS": (
        "expense_shares",
        shares.watch_residuals,
        itemgetter(shares.UNBALANCED_EXPENSES),
    ),
    "STREAM_REFERENCE_CHECK": ("recharges", shares.check_recharges, judged_recharges),
    "STREAM_REQUEST_ACTIVITY": (
        "work_requests",
        requests.count_activity,
        itemgetter(requests.DAILY_ACTIVITY),
    ),
    "STREAM_UNDONE_DELETES": (
        "work_requests",
        requests.pair_undone_deletes,
        itemgetter(requests.UNDONE_DELETES),
    ),
}


class FailAfterCommitStore(TableStore):
    """Store that raises right after committing, so Spark replays the published micro-batch."""

    def publish(self, changes, **progress):
        super().publish(changes, **progress)
        raise InterruptedError("power cut")


def run_in_pieces(spark, source: str, work_dir: Path, name: str):
    """Stream a table in three randomized micro-batches, failing and restarting after the first."""
    feed_table, start_stream, read_result = STREAMS[name]
    arrow_table = pq.read_table(f"{source}/{feed_table}.parquet")
    shuffled_indices = random.Random(2).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    (work_dir / "feed").mkdir()
    for i in range(3):
        pq.write_table(
            arrow_table.take(shuffled_indices[i::3]), work_dir / "feed" / f"{i}.parquet"
        )
    feed = FileFeed(str(work_dir / "feed"), files_per_batch=1)
    output_path = str(work_dir / "out")

    with pytest.raises(StreamingQueryException, match="power cut"):
        start_stream(
            FailAfterCommitStore(spark, output_path, source), feed
        ).awaitTermination()
    store = TableStore(spark, output_path)
    start_stream(store, feed).awaitTermination()

    assert store.release == 3
    return read_result(store).toArrow()


@pytest.fixture(scope="module")
def final_tables(spark, sample, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_in_pieces, spark, sample, tmp_path_factory.mktemp("stream"), name
            )
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_with_out_of_order_input_matches_batch_result(
    name, final_tables, sample
):
    assert_matches_sql(final_tables[name].result(), sample, getattr(streams_sql, name))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds a feed file, runs a stream to completion and returns its store."""
    source = write_database(tmp_path / "in")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def run_batch(start_stream, feed_table, records):
        pq.write_table(
            make_arrow_table(feed_table, records),
            feed_dir / f"{len([*feed_dir.iterdir()])}.parquet",
        )
        store = TableStore(spark, str(tmp_path / "out"), source)
        start_stream(store, FileFeed(str(feed_dir))).awaitTermination()
        return store

    return run_batch


def test_deduplicates_messages_within_and_across_batches(deliver):
    accepted = make_intake_message(5, 7)
    rejected = make_intake_message(6, 7, term="soon")

    deliver(loans.keep_contracts, "loan_intake", [accepted, accepted, rejected])
    deliver(loans.keep_contracts, "loan_intake", [])
    store = deliver(
        loans.keep_contracts,
        "loan_intake",
        [accepted, rejected, make_intake_message(1, 7)],
    )

    contracts = collect_by_key(
        store[loans.CURRENT_CONTRACTS], "loan_id", "intake_id", "accepted_messages"
    )
    assert contracts == {7: (5, 2)}
    assert collect_by_key(store[loans.REJECTED_INTAKE], "intake_id", "errors") == {
        6: "term"
    }


def test_shortening_contract_term_removes_later_forecast_months(deliver):
    def run_forecast(*messages):
        store = deliver(loans.keep_cash_forecast, "loan_intake", messages)
        return sorted(row.payment for row in store[loans.FORECAST].collect())

    assert (
        run_forecast(make_intake_message(1, 7, day=1, term="4", annual_rate_pct="0"))
        == [250] * 4
    )
    assert (
        run_forecast(make_intake_message(2, 7, day=2, term="2", annual_rate_pct="0"))
        == [500] * 2
    )


def test_balancing_update_removes_expense_from_unbalanced_table(deliver):
    def apply_share_updates(*updates):
        records = [
            {
                "expense_id": 1,
                "asset_id": asset_id,
                "share_pct": Decimal(pct),
                "row_version": version,
            }
            for asset_id, pct, version in updates
        ]
        store = deliver(shares.watch_residuals, "expense_shares", records)
        return collect_by_key(
            store[shares.UNBALANCED_EXPENSES], "expense_id", "asset_count", "residual"
        )

    assert apply_share_updates((1, 60, 1), (2, 30, 1)) == {1: (2, 10)}
    assert apply_share_updates((1, 5, 0), (2, 40, 2)) == {}


def test_single_row_batch_reads_only_matching_partitions(deliver, monkeypatch):
    messages_across_partitions = [
        make_intake_message(i << 20, i << 16) for i in range(3)
    ]
    deliver(loans.keep_contracts, "loan_intake", messages_across_partitions)
    partitions_read = set()
    original_parts = TableStore.parts

    def spy_on_parts(store, name, labels):
        partitions_read.update(labels)
        return original_parts(store, name, labels)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "parts", spy_on_parts)
        store = deliver(
            loans.keep_contracts,
            "loan_intake",
            [make_intake_message((1 << 20) + 1, 1 << 16)],
        )

    assert partitions_read == {"1"}
    assert collect_multiset(store[loans.CURRENT_CONTRACTS], "accepted_messages") == {
        (1,): 2,
        (2,): 1,
    }


def test_undo_window_excludes_start_and_includes_end(spark):
    # The seven-day window spans the start of daylight saving time in the session time zone.
    deleted_at = datetime(2024, 3, 27, 12)
    epsilon = timedelta(microseconds=1)
    offsets = [
        -epsilon,
        timedelta(0),
        epsilon,
        timedelta(days=6),
        timedelta(days=7),
        timedelta(days=7) + epsilon,
    ]
    records = [
        make_request(n, "DELETE", listing_id=n, requested_at=deleted_at)
        for n in range(len(offsets))
    ]
    records += [
        make_request(10 + n, "RESTORE", asset_no=n, requested_at=deleted_at + offset)
        for n, offset in enumerate(offsets)
    ]
    requests_df = table(spark, "work_requests", records)
    listings_df = table(
        spark,
        "listings",
        [{"listing_id": n, "asset_no": n} for n in range(len(offsets))],
    )
    deletes_df = get_timestamped_deletes(requests_df, listings_df)
    restores_df = get_timestamped_restores(requests_df)

    seconds_to_restore = collect_by_key(
        find_undo_pairs(deletes_df, restores_df), "delete_id", "seconds_between"
    )
    undone_flags = collect_by_key(
        flag_undone(deletes_df, restores_df), "request_id", "undone"
    )

    assert seconds_to_restore == {2: 0, 3: 6 * 86400, 4: 7 * 86400}
    assert undone_flags == {n: n in seconds_to_restore for n in range(len(offsets))}
