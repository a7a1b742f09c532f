from unittest.mock import Mock

import pytest

from tidemark.errors import ConcurrentUpdate, ColumnNameCollision
from tidemark.runtime.retry import (
    MAX_CONFLICT_ATTEMPTS,
    RetryPolicy,
    summarize_error,
    retry_on_conflict,
)


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    """Record the backoff delays between attempts instead of sleeping."""
    delays = []
    monkeypatch.setattr("tidemark.runtime.retry.sleep", delays.append)
    return delays


def test_transient_error_is_retried_and_logged(waits, caplog):
    operation = Mock(side_effect=[OSError("dropped"), OSError("dropped"), "rows"])
    assert RetryPolicy().call("reading", operation) == "rows"
    assert waits == [1, 2]
    assert caplog.text.count("OSError: dropped") == 2


def test_exponential_backoff_is_capped_and_last_error_is_raised(waits):
    with pytest.raises(OSError):
        RetryPolicy(attempts=7).call("reading", Mock(side_effect=OSError))
    assert waits == [1, 2, 4, 8, 8, 8]


def test_permanent_error_is_not_retried(waits):
    with pytest.raises(ColumnNameCollision):
        RetryPolicy().call("reading", Mock(side_effect=ColumnNameCollision))
    assert waits == []


def test_write_conflict_is_retried_up_to_max_attempts():
    assert retry_on_conflict(Mock(side_effect=[ConcurrentUpdate(), "done"])) == "done"
    conflicting_operation = Mock(side_effect=ConcurrentUpdate)
    with pytest.raises(ConcurrentUpdate):
        retry_on_conflict(conflicting_operation)
    assert conflicting_operation.call_count == MAX_CONFLICT_ATTEMPTS


def test_error_summary_is_single_line_without_stack_trace():
    assert (
        summarize_error(OSError("no\n route\n\tat Socket.connect"))
        == "OSError: no route"
    )
