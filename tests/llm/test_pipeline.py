"""Test the corpus pipeline stage by stage on edge cases and end to end on a dataset."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from coverlake.llm import queries
from coverlake.llm.corpus import read_table, store
from tests.llm.corpora import CLASHING_NAMES, make_documents_df

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars long"

# The password below is a fake test credential.
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (-1, "", "en", "a", 0),
    *[(-2, "the very same row with password=made-up", "en", "a", 39)] * 2,
    (-3, " ".join(map(str, range(100_000))), None, "a", None),
]


@pytest.mark.parametrize(("rows", "ids"), [(EDGE_CASE_ROWS, [-3, -2, -1]), ([], [])])
def test_stages_handle_edge_cases_and_preserve_columns(spark, small_folder, rows, ids):
    docs_df = make_documents_df(spark, rows, EXTRA_COLUMNS_SCHEMA)
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, small_folder))
    mixed_rows = docs_df.collect()
    assert sorted(row.doc_id for row in mixed_rows) == ids
    assert all(
        row[5:-1] == tuple(CLASHING_NAMES) and "made-up" not in row.text
        for row in mixed_rows
    )


def test_pipeline_applies_every_stage_end_to_end(spark, medium_folder):
    mixed_rows = corpus_pipeline.run(spark, medium_folder).collect()
    ids = {row.doc_id for row in mixed_rows}
    assert (
        len({(row.doc_id, row.copy_index) for row in mixed_rows})
        == len(mixed_rows)
        > len(ids)
    )

    toxic_rows = (
        read_table(spark, medium_folder, "labels").filter("toxic = 1").collect()
    )
    assert sum(row.doc_id in ids for row in toxic_rows) < 0.25 * len(toxic_rows)
    groups = [
        r
        for r in queries.simhash_groups(spark, medium_folder).collect()
        if r.doc_id in ids
    ]
    assert len({row.component_id for row in groups}) == len(ids)
    leaks = (
        queries.benchmark_leaks(spark, medium_folder).filter("contaminated").collect()
    )
    assert leaks and ids.isdisjoint(row.doc_id for row in leaks)
    assert any("[SECRET]" in row.text for row in mixed_rows)
    assert not any(
        re.search("AKIA[A-Z0-9]{16}|[0-9a-f]{24}", row.text) for row in mixed_rows
    )
