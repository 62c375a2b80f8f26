"""Fault injection helpers that simulate executor loss and job crashes."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark import TaskContext

from tripmart.sources.warehouse import Transaction


def inject_task_failures(df):
    """Return the same rows, but make every task fail on its first attempt after emitting all of its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def crash_on_publish(after=0):
    """Allow ``after`` publishes, then fail the next with its data already written. Assert that the block raises."""
    original_publish = Transaction.publish
    published = []

    def failing_publish(transaction):
        if len(published) == after:
            raise OSError("stopped on purpose")
        published.append(original_publish(transaction))
        return published[-1]

    with mock.patch.object(Transaction, "publish", failing_publish), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
