"""Making a job stop at a chosen write, or lose its tasks."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark import TaskContext

from landfall.sources.tables import ParquetTable

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(table_name, after_write=False):
    """Expect the block to be stopped just before, or just after, it writes a table whose path ends so."""
    write = ParquetTable._write

    def write_and_stop(table, *arguments):
        is_chosen = table.path.endswith(table_name)
        if after_write or not is_chosen:
            write(table, *arguments)
        if is_chosen:
            raise OSError(_INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(ParquetTable, "_write", write_and_stop), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield


def fail_first_task_attempts(df):
    """The rows of ``df``, from tasks that each fail once after they have handed on all of them."""

    def fail_at_the_end(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError(_INJECTED_FAILURE_MESSAGE)

    packed = df.selectExpr("struct(*) AS row")
    return packed.mapInArrow(fail_at_the_end, packed.schema).select("row.*")
