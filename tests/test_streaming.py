"""Tests that the claim streams converge to the batch result regardless of how files arrive."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coverlake import RawPortfolio, streaming
from coverlake.definitions import get_definition
from coverlake.plans.entities import CLAIMS, COMPANIES, CONTRACTS, MEMBERS
from coverlake.sources.keyed_table import KeyedTable
from coverlake.streaming.feed import pre_aggregate_batches
from coverlake.streaming.tables import contract_month_totals
from tests.odd_portfolio import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    raw_row,
    text_table,
    write_extracts,
)


class LandingZone:
    """An input directory for claim files, with a query's checkpoint and output table paths."""

    def __init__(self, spark, base_dir):
        self.files = base_dir / "inbox"
        self.files.mkdir()
        self.feed = streaming.ClaimFeed(spark, str(self.files), files_per_batch=1)
        self.checkpoint = str(base_dir / "checkpoint")
        self.table = str(base_dir / "table")

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self.files.iterdir()))
            pq.write_table(
                text_table(CLAIMS, rows), self.files / f"{file_index}.parquet"
            )


@pytest.fixture
def inbox(spread_spark, tmp_path):
    return LandingZone(spread_spark, tmp_path)


def replay_edge_case_claims(inbox, start_query):
    """Stream the edge-case claims out of order, redelivering the first batch after a restart."""
    claims = generate_edge_case_rows(seed=1)[CLAIMS]
    random.Random(4).shuffle(claims)
    for batches in ([claims[0::3], claims[1::3]], [claims[2::3] + claims[0::3]]):
        inbox.deliver(*batches)
        query = start_query()
        query.awaitTermination()
        assert len(query.recentProgress) == len(batches)
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert (
        inbox.feed.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_pre_aggregation_removes_only_exact_duplicates(spark):
    distinct_rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("a", " "),
        (None, None),
    ]
    df = create_df(spark, distinct_rows * 50, "left string, right string").repartition(
        1
    )
    assert_same_rows(pre_aggregate_batches(df, df.columns), distinct_rows)


def test_silver_claims_stream_matches_sql(spark, inbox, odd_folder):
    replay_edge_case_claims(
        inbox,
        lambda: streaming.start_silver_claims(
            inbox.feed, inbox.table, inbox.checkpoint
        ),
    )
    assert_matches_sql(
        spark.read.parquet(inbox.table), get_definition("silver_claims"), odd_folder
    )


@pytest.mark.parametrize(
    ("open_table", "start", "expected"),
    [
        (
            streaming.monthly_claims_table,
            streaming.start_monthly_claims,
            "claims_monthly",
        ),
        (streaming.alert_table, streaming.start_loss_ratio_alerts, "loss_ratio_alerts"),
    ],
)
def test_keyed_tables_match_sql(
    spread_spark, inbox, odd_folder, open_table, start, expected
):
    table = open_table(spread_spark, inbox.table)
    portfolio = RawPortfolio(spread_spark, odd_folder)
    replay_edge_case_claims(
        inbox, lambda: start(inbox.feed, portfolio, table, inbox.checkpoint)
    )
    assert table.read().count() > 0
    assert_matches_sql(table.read(), get_definition(expected), odd_folder)


def write_single_company_extracts(folder, premium=100, claims=()):
    """Write extracts for one company, one member and a contract earning premium in January 2025."""
    term = {
        "vigencia_inicio": "2025-01-01",
        "vigencia_fim": "2025-01-31",
        "valor_mensal": premium,
    }
    rows = {
        COMPANIES: [raw_row(COMPANIES, empresa_id=1)],
        CONTRACTS: [raw_row(CONTRACTS, contrato_id=2, empresa_id=1, **term)],
        MEMBERS: [raw_row(MEMBERS, beneficiario_id=3, contrato_id=2)],
        CLAIMS: claims,
    }
    return write_extracts(folder, rows)


@pytest.fixture
def one_company(spread_spark, tmp_path):
    return RawPortfolio(
        spread_spark, write_single_company_extracts(tmp_path / "extracts")
    )


def make_claim_row(event_id, amount):
    return raw_row(
        CLAIMS,
        evento_id=event_id,
        beneficiario_id=3,
        data_evento="2025-01-09",
        valor_sinistro=amount,
    )


def test_alert_is_raised_escalated_and_cleared(spark, inbox, one_company):
    table = streaming.alert_table(spark, inbox.table)
    steps = [("70", [(70, "alert")]), ("30", [(100, "critical")]), ("-30,01", [])]
    for event_id, (amount, expected) in enumerate(steps):
        inbox.deliver([make_claim_row(event_id, amount)])
        query = streaming.start_loss_ratio_alerts(
            inbox.feed, one_company, table, inbox.checkpoint
        )
        query.awaitTermination()
        assert_same_rows(table.read().select("claim_cost", "risk_band"), expected)


def test_restart_with_new_as_of_date_or_premium_matches_batch(
    spread_spark, inbox, tmp_path
):
    table = streaming.alert_table(spread_spark, inbox.table)
    inbox.deliver([make_claim_row(1, "80")])
    steps = [
        (date(2024, 12, 31), 100, []),
        (date(2025, 6, 30), 100, [(80, 100, "alert")]),
        (date(2025, 6, 30), 50, [(80, 50, "critical")]),
        (date(2026, 1, 31), 50, []),
    ]
    for i, (as_of, premium, expected) in enumerate(steps):
        extracts = write_single_company_extracts(tmp_path / f"extracts-{i}", premium)
        portfolio = RawPortfolio(spread_spark, extracts, as_of)
        query = streaming.start_loss_ratio_alerts(
            inbox.feed, portfolio, table, inbox.checkpoint
        )
        query.awaitTermination()
        assert_same_rows(
            table.read().select("claim_cost", "earned_premium", "risk_band"), expected
        )


def test_join_salts_hot_keys_without_shuffling_members(spread_spark, inbox, tmp_path):
    claims = [make_claim_row(event_id, "1") for event_id in range(6000)]
    portfolio = RawPortfolio(
        spread_spark, write_single_company_extracts(tmp_path / "past", claims=claims)
    )
    inbox.deliver(claims)
    writer = contract_month_totals(inbox.feed, portfolio).writeStream.outputMode(
        "update"
    )
    query = inbox.feed.start(
        writer.format("memory").queryName("hot_member"), inbox.checkpoint
    )
    query.awaitTermination()
    assert_same_rows(spread_spark.table("hot_member"), [(2, 2025 * 12, 6000, 6000)])

    plan = query._jsq.explainInternal(False).splitlines()
    (join_index,) = (i for i, line in enumerate(plan) if "SortMergeJoin" in line)
    members_side = [
        line for line in plan[join_index + 1 :] if not line.strip().startswith(":")
    ]
    assert "_salt" in plan[join_index]
    assert "Bucketed: true" in "".join(members_side) and "Exchange" not in "".join(
        members_side
    )


def test_csv_stream_fails_on_unclosed_quote(inbox):
    lines = [
        ",".join(CLAIMS.columns),
        '1,3,2025-01-09,,,"10',
        "2,3,2025-01-09,,,20",
        "",
    ]
    (inbox.files / "claims.csv").write_text("\n".join(lines), encoding="utf-8")
    feed = replace(inbox.feed, file_format="csv")
    with pytest.raises(StreamingQueryException, match="never closed"):
        streaming.start_silver_claims(
            feed, inbox.table, inbox.checkpoint
        ).awaitTermination()


def test_crash_between_write_and_commit_does_not_double_count(
    spark, inbox, one_company
):
    class CrashingTable(KeyedTable):
        def merge(self, rows, batch_id, remove_when=None):
            super().merge(rows, batch_id, remove_when)
            raise OSError("power cut")

    def run_query(target):
        query = streaming.start_monthly_claims(
            inbox.feed, one_company, target, inbox.checkpoint
        )
        query.awaitTermination()

    table = streaming.monthly_claims_table(spark, inbox.table)
    inbox.deliver([make_claim_row(1, "10")])
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_query(CrashingTable(**vars(table)))
    inbox.deliver([make_claim_row(1, "10"), make_claim_row(2, "0,50")])
    run_query(table)
    assert_same_rows(table.read(), [(2, "2025-01", Decimal("10.50"), 2)])


def test_deduplication_reads_state_store_once_per_new_claim(spark, inbox, one_company):
    table = streaming.monthly_claims_table(spark, inbox.table)
    inbox.deliver([make_claim_row(event_id, "1") for event_id in range(1000)])
    query = streaming.start_monthly_claims(
        inbox.feed, one_company, table, inbox.checkpoint
    )
    query.awaitTermination()
    (dedupe_op,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedupe_op.customMetrics["rocksdbGetCount"] == 1000
    assert_same_rows(table.read(), [(2, "2025-01", 1000, 1000)])
