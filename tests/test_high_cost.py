"""Tests for high-cost claimant reports, using three members with two tied at the cutoff."""

from __future__ import annotations

import pytest

from coverlake import reports
from coverlake.plans.entities import CLAIMS, MEMBERS
from tests.support import assert_same_rows, raw_row, write_extracts


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ages = {1: 70, 2: 10, 3: 30}
    claims = [(1, 90), (2, 30), (2, 30), (2, 30), (3, 10), (404, 5000)]
    rows = {
        MEMBERS: [
            raw_row(
                MEMBERS,
                beneficiario_id=member_id,
                data_nascimento=f"{2025 - age}-06-30",
            )
            for member_id, age in ages.items()
        ],
        CLAIMS: [
            raw_row(
                CLAIMS,
                evento_id=claim_id,
                beneficiario_id=member_id,
                valor_sinistro=amount,
            )
            for claim_id, (member_id, amount) in enumerate(claims)
        ],
    }
    return write_extracts(tmp_path_factory.mktemp("three_members"), rows)


def test_breaks_ties_by_lowest_id_and_excludes_unknown_members(spark, folder):
    groups_df = reports.high_cost_claimants(spark, folder).select(
        "beneficiario_id", "claimant_group"
    )
    assert_same_rows(groups_df.distinct(), [(1, "HCC"), (2, "Demais"), (3, "Demais")])


def test_cost_ratio_decomposes_into_frequency_and_severity(spark, folder):
    ratios_df = reports.frequency_severity(spark, folder).select(
        "claimant_group", "frequency_ratio", "severity_ratio", "cost_ratio"
    )
    assert_same_rows(ratios_df, [("HCC", 0.5, 3.6, 1.8), ("Demais", 1.0, 1.0, 1.0)])


@pytest.mark.parametrize(
    ("per_member", "others"),
    [
        (False, [(10, 3, 0.15, 10.0), (30, 1, 0.05, 10.0)]),
        (True, [(10, 1, 0.1, 20.0), (30, 1, 0.1, 20.0)]),
    ],
)
def test_age_profile_is_weighted_by_claim_or_member(spark, folder, per_member, others):
    nonempty_bins_df = reports.hcc_age_profile(
        spark, folder, per_member=per_member
    ).filter("density > 0")
    assert_same_rows(
        nonempty_bins_df,
        [("HCC", 65, 1, 0.2, 70.0), *(("Demais", *row) for row in others)],
    )
