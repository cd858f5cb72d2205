"""Test the corpus queries against their reference SQL and through the CLI."""

from collections import Counter

import duckdb
import pytest

from priceloupe.llm import queries, sql
from priceloupe.llm.__main__ import main


@pytest.fixture(scope="module")
def gappy_dir(sample_dir, tmp_path_factory):
    """Write a copy of the sample data with nulls, empty texts and duplicate page HTML."""
    data_dir = tmp_path_factory.mktemp("gappy")
    replacements = {
        "documents": "CASE doc_id % 17 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE text END AS text",
        "pages": "if(page_id % 7 = 0, NULL, max(html) OVER (PARTITION BY page_id % 30)) AS html",
    }
    for table, expression in replacements.items():
        relation = duckdb.sql(
            f"SELECT * REPLACE ({expression}) FROM '{sample_dir}/{table}.parquet'"
        )
        relation.write_parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.boilerplate_lines, sql.BOILERPLATE_LINES, id="lines"),
        pytest.param(queries.jaccard_groups, sql.JACCARD_GROUPS, id="jaccard"),
        pytest.param(queries.warc_round_trip, sql.WARC_RECORDS, id="warc"),
    ],
)
def test_query_matches_reference_sql(spark, gappy_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{gappy_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement)
        result_df = query(spark, gappy_dir)
        assert result_df.columns == expected.columns
        assert Counter(map(tuple, result_df.collect())) == Counter(expected.fetchall())


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["bpe_round_trip", sample_dir, str(tmp_path / "out")])
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs_df.count()
