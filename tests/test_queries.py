"""Compare each query that can be expressed in SQL with its cross-check statement on the sample data."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from eventlens.queries import crosscheck, live, quality
from eventlens.queries.catalog import QUERIES
from tests.support import assert_rows_equal, run_crosscheck, collect_records

# Queries with a free-form column, mapped to (cross-check statement for the other columns, column to ignore).
PARTIAL_CROSSCHECKS = {
    live.trade_feed_stream: ("published_ticks", "message"),
    live.alert_messages: ("alert_wording", "description"),
    live.alert_outbox_stream: ("outbox_wording", "description"),
    quality.dq_uniqueness: ("repeated_keys", "examples"),
    quality.dq_validity: ("range_breaches", "examples"),
    quality.dq_referential: ("orphan_symbols", "examples"),
}
CROSSCHECKS = {
    query: (name,) for name, query in QUERIES.items() if crosscheck.has_statement(name)
} | PARTIAL_CROSSCHECKS


@pytest.fixture(scope="module")
def answers(request, spark, data_root) -> Iterator[dict[Callable, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle on data this small."""

    def run_query(query: Callable) -> list[dict]:
        return collect_records(query(spark, str(data_root / "sf0.01")))

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", CROSSCHECKS, ids=lambda query: query.__name__)
def test_query_matches_sql_crosscheck(query, answers, data_root):
    statement_name, *ignored_columns = CROSSCHECKS[query]
    expected = run_crosscheck(statement_name, data_root / "sf0.01")
    assert expected
    assert_rows_equal(answers.pop(query).result(), expected, ignoring=ignored_columns)
