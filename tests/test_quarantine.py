"""Tests for line-level CSV ingestion and quarantine, using deliberately malformed lines."""

from __future__ import annotations

import csv
import io
from itertools import product
from pathlib import Path

import pytest

from coverlake import Lakehouse
from coverlake.jobs.quarantine import audit_line_counts, validate_csv_lines
from coverlake.operators.summaries import with_label_columns
from coverlake.plans.entities import ENTITIES, INSURERS
from coverlake.sources.csv_files import parse_and_validate_lines, read_lines
from tests.support import assert_same_rows, create_df, write_csv_extracts

HEADER = "operadora_id,operadora_nome"
VALID_LINES = {
    '1,"Saúde, ""Sul"""': ("1", 'Saúde, "Sul"'),
    ' x ,""': (" x ", None),
    ",": (None, None),
    HEADER: ("operadora_id", "operadora_nome"),
}
MALFORMED_LINES = {
    '2,"open': "unclosed_quote",
    '3,"open""': "unclosed_quote",
    '4,a,"open and extra': "unclosed_quote",
    "5,R$ 1.234,56": "extra_fields",
    '"6,7"': "missing_fields",
    "": "missing_fields",
}


def test_each_line_is_accepted_or_quarantined_independently(spark, tmp_path):
    landing_dir = write_csv_extracts(tmp_path, {entity: [] for entity in ENTITIES})
    file = Path(landing_dir, INSURERS.name, "more.csv")
    content = "\r\n".join([HEADER, *MALFORMED_LINES, *VALID_LINES, ""]).encode(
        "utf-8-sig"
    )
    file.write_bytes(content)

    lakehouse = Lakehouse(spark)
    audit = lakehouse.ingest_lines(landing_dir)
    accepted_chars = sum(
        len(value or "") for row in VALID_LINES.values() for value in row
    )
    expected_counts = (
        "raw_operadoras",
        4,
        3,
        1,
        2,
        accepted_chars,
        sum(map(len, MALFORMED_LINES)),
    )
    assert_same_rows(
        audit, [expected_counts, *((e.raw_table, *[0] * 6) for e in ENTITIES[:-1])]
    )
    assert_same_rows(lakehouse.bronze.table("raw_operadoras"), VALID_LINES.values())
    assert_same_rows(
        lakehouse.bronze.table("quarantine"),
        [
            ("raw_operadoras", f"file:{file}", reason, line)
            for line, reason in MALFORMED_LINES.items()
        ],
    )
    assert file.read_bytes() == content


def test_line_parser_round_trips_edge_case_values(spark):
    texts = [
        "".join(parts)
        for parts in product(["", " ", "a", ",", '"', "\\", "\0"], repeat=3)
    ]
    records = [[text, text] for text in (*texts, '"' * 50_000)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_df(
        spark, zip(buffer.getvalue().splitlines()), "line string"
    ).repartition(1)
    parsed_rows = parse_and_validate_lines(lines_df, width=2).collect()
    assert {row.reason for row in parsed_rows} == {None}
    assert sorted(
        [value or "" for value in row.fields] for row in parsed_rows
    ) == sorted(records)


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    rows = [(str(number), "name") for number in range(10_000)]
    (tmp_path / "large.csv").write_text(
        "\n".join([HEADER, *map(",".join, rows)]), encoding="utf-8"
    )
    assert read_lines(session, str(tmp_path)).rdd.getNumPartitions() > 4
    assert_same_rows(
        validate_csv_lines(session, str(tmp_path), INSURERS.columns).accepted, rows
    )


def test_line_count_or_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,a\n2,b\n", encoding="utf-8")
    lines = validate_csv_lines(spark, str(tmp_path), INSURERS.columns)
    truncated = lines._replace(accepted=lines.accepted.limit(1))
    with pytest.raises(RuntimeError, match="2 lines were read, but 1 stored"):
        audit_line_counts(
            {"insurers": truncated},
            with_label_columns(lines.broken, table_name="insurers"),
        )

    (tmp_path / "b.csv").write_text(
        "operadora_nome,operadora_id\nc,3\n", encoding="utf-8"
    )
    with pytest.raises(ValueError, match="lacks the header"):
        validate_csv_lines(spark, str(tmp_path), INSURERS.columns)
