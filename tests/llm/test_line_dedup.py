"""Test boilerplate removal against exact distinct site counts per line."""

import random
import re
from collections import Counter, defaultdict

import pytest

from priceloupe.llm import queries
from priceloupe.llm.line_dedup import remove_boilerplate_lines
from tests.llm.corpora import (
    preserves_conflicting_columns,
    get_physical_plan,
    with_conflicting_columns,
)


def brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip() and site is not None:
                sites_by_line[line.strip()].add(site)
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line for line in lines if len(sites_by_line[line.strip()]) < min_sites
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), (
            "\n".join(retained_lines) if lines else None
        )


def assert_matches_brute_force(spark, rows, min_sites, **options):
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned_df = remove_boilerplate_lines(
        with_conflicting_columns(docs_df), min_sites, **options
    )
    cleaned_rows = cleaned_df.collect()
    actual = Counter(
        (row.doc_id, row.n_lines, row.n_lines_removed, row.text) for row in cleaned_rows
    )
    assert actual == Counter(brute_force(rows, min_sites))
    assert preserves_conflicting_columns(cleaned_rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(cleaned_df))


@pytest.mark.parametrize("sketch_bits", [6, 9])
def test_results_are_exact_near_threshold_despite_sketch_error(
    spark, no_broadcast, sketch_bits
):
    rng = random.Random(3)
    lines_by_site = defaultdict(list)
    for num_sites in [1, 50, *range(290, 311), 599]:
        for site in rng.sample(range(600), num_sites):
            lines_by_site[site].append(f"seen on {num_sites} sites")
    rows = [
        (site, "\n".join(lines), f"site{site}") for site, lines in lines_by_site.items()
    ]
    rows += [(1000 + n, "only here\nseen on 299 sites", None) for n in range(100)]
    rows += [(2000 + n, "only here", "site0") for n in range(400)]
    assert_matches_brute_force(spark, rows, 300, sketch_bits=sketch_bits)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join("menu" if n % 2 else f"line {n}" for n in range(100_000))
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "menu", "a"),
        (4, "\n  menu\r\n\nbody\nmenu\n", "b"),
        (5, "twice\nmenu", "c"),
        (5, "twice\nmenu", "c"),
        (5, "menu\nsame id", "c"),
        (None, "Menu\nmenu", None),
        (6, long_text, "d"),
    ]
    assert_matches_brute_force(spark, rows, 2)
    assert_matches_brute_force(spark, [], 2)


def test_boilerplate_lines_query_on_sample_data(spark, larger_dir):
    docs_df = queries.read_table(spark, larger_dir, "documents")
    expected = list(
        brute_force(docs_df.select("doc_id", "text", "source").collect(), 10)
    )
    assert sorted(queries.boilerplate_lines(spark, larger_dir).collect()) == sorted(
        expected
    )
    assert any(num_removed for _, _, num_removed, _ in expected)
