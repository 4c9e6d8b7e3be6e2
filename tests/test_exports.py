"""Tests that the denormalized claims export is readable outside Spark."""

from __future__ import annotations

import csv
import gzip

from coverlake.jobs.results import result_csv_roundtrip
from coverlake.plans.entities import CLAIMS, COMPANIES, MEMBERS
from tests.support import assert_same_rows, raw_rows, write_extracts


def test_export_writes_gzipped_csv_and_preserves_values(spark, tmp_path):
    name = 'A, "B" \\ C\nD'
    rows = {
        COMPANIES: raw_rows(COMPANIES, "empresa_id empresa_nome", [(1, name)]),
        MEMBERS: raw_rows(MEMBERS, "beneficiario_id empresa_id", [(2, 1)]),
        CLAIMS: raw_rows(
            CLAIMS, "evento_id beneficiario_id", [(n, 2) for n in range(500)]
        ),
    }
    extracts_dir = write_extracts(tmp_path / "extracts", rows)
    export_dir = tmp_path / "export"
    summary_df = result_csv_roundtrip(spark, extracts_dir, str(export_dir))
    assert_same_rows(summary_df.select("empresa_nome", "claims"), [(name, 500)])

    exported_rows = []
    for path in export_dir.glob("part-*"):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
            exported_rows += [
                (row["evento_id"], row["empresa_nome"]) for row in csv.DictReader(file)
            ]
    assert_same_rows(exported_rows, [(str(n), name) for n in range(500)])
