"""Tests for hospital bill audits, episodes and pre-admission ER visits on hand-computed cases."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from coverlake import reports
from coverlake.plans.entities import CLAIMS, MEMBERS
from tests.support import assert_same_rows, raw_rows, write_extracts

ADMISSION = "Internação"
SURGERY = "Cirurgia"
VISIT = "Pronto-socorro"


def day(offset):
    return None if offset is None else date(2025, 1, 1) + timedelta(offset)


def write_claims_portfolio(folder, claims):
    """Write extracts for members 0-9 and claims given as (member ID, day offset, type, amount)."""
    rows = [
        (i, member_id, day(offset), *rest)
        for i, (member_id, offset, *rest) in enumerate(claims)
    ]
    columns = "evento_id beneficiario_id data_evento tipo_evento valor_sinistro"
    members = raw_rows(MEMBERS, "beneficiario_id", zip(range(10)))
    return write_extracts(
        folder, {MEMBERS: members, CLAIMS: raw_rows(CLAIMS, columns, rows)}
    )


def test_er_cascade_counts_admissions_1_to_30_days_after_visit(spark, tmp_path):
    claims = [(member_id, 0, VISIT, 1) for member_id in range(4)]
    claims += [
        (member_id, gap, ADMISSION, 1) for member_id, gap in enumerate([0, 1, 30, 31])
    ]
    actual = reports.er_admission_cascade(
        spark, write_claims_portfolio(tmp_path, claims)
    )
    assert_same_rows(actual, [(False, 4, 2, 50.0, 2, 15.5)])


def test_gap_over_30_days_starts_new_episode(spark, tmp_path):
    claims = [(1, 0, ADMISSION, 100), (1, 0, ADMISSION, 10), (1, 30, SURGERY, None)]
    claims += [(1, 60, ADMISSION, -5), (1, 61, VISIT, 7), (1, 91, SURGERY, 1)]
    claims += [(1, None, SURGERY, 9), (99, 0, SURGERY, 9)]
    assert_same_rows(
        reports.hospital_episodes(spark, write_claims_portfolio(tmp_path, claims)),
        [
            (1, 1, day(0), day(60), 4, 1, 0, 105, -5),
            (1, 2, day(91), day(91), 1, 0, 0, 1, 0),
        ],
    )


def test_bill_audit_flags_outliers_and_same_day_bills(spark, tmp_path):
    # Both peer groups have quartiles 22.5, 35 and 47.5, so the outlier threshold is 122.50.
    claims = [
        (None, 0, SURGERY, amount) for amount in (10, 20, 30, 40, 50, "122,51", 0, -9)
    ]
    claims += [(1, None, ADMISSION, amount) for amount in (30, 40, 50, "122,50")]
    claims += [(99, 5, ADMISSION, 10), (99, 5, ADMISSION, 20)]
    audit_df = reports.hospital_bill_audit(
        spark, write_claims_portfolio(tmp_path, claims)
    )
    assert_same_rows(
        audit_df.select(
            "valor_sinistro", "peers", "peer_median", "outlier", "same_day_bills"
        ),
        [
            (Decimal("122.51"), 6, 35.0, True, 1),
            (10, 6, 35.0, False, 2),
            (20, 6, 35.0, False, 2),
        ],
    )
