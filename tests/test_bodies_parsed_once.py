"""Response bodies are large, so a job parses each once, however many of its columns read the document."""

import re

import pytest

from vitrine.jobs import api, planning, reports


@pytest.mark.parametrize("job", [api.api_page_cutoff_compat, planning.recrawl_plan, reports.new_products_per_run, reports.union_feeds])
def test_bodies_are_parsed_once(spark, tables, job, capsys):
    names = ("api_captures", "category_nav", "crawl_runs", "html_captures", "product_store")
    job(spark, tables(**{name: [] for name in names})).explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert len(re.findall(r"parseJson\([^()]*(?:concat\([^()]*)?\bbody#", optimized, re.I)) == 1


def test_product_lists_are_read_once(spark, tables, capsys):
    reports.union_feeds(spark, tables(api_captures=[], html_captures=[])).explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("$.data.category.products,") == 1
