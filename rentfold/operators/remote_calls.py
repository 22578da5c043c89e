"""Calls to an external service from multiple Spark tasks under a shared rate limit.

Calls cost money or risk being blocked, so duplicates should be avoided. A single Spark job makes
all the calls, with one task per connection, and each task checkpoints its own responses.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import islice
from typing import Any
from urllib.error import HTTPError
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rentfold.sources.journals import Journal, ReplyTable
from rentfold.sources.scratch import passing_copies, stage_with_count

# Unauthorized, Forbidden, and Too Many Requests.
REJECTED_STATUS_CODES = (401, 403, 429)


class ServiceError(RuntimeError):
    """Raised when calls cannot continue. Responses received so far have been persisted."""


@dataclass(frozen=True)
class RateLimitedService:
    """A function that makes one service call, with its rate limit and backoff settings.

    `connections` tasks run concurrently and split the rate limit evenly. Each persists its responses
    every `calls_per_batch` calls, so a killed job or lost executor repeats at most one batch per
    connection, and an error in `call` repeats none. Keep speculative execution disabled for jobs that
    call a service, as it would duplicate calls.

    After a rejection, a connection waits `backoff_seconds`, doubling on each consecutive rejection.
    The job fails after `most_refusals` consecutive rejections, or if every call was rejected.
    """

    call: Callable[[str], Any]
    calls_per_second: float
    connections: int = 8
    calls_per_batch: int = 20
    backoff_seconds: float = 1.0
    most_refusals: int = 5


@dataclass(frozen=True)
class CallResult:
    """The result of one call. `reply` is None on a connection failure or an error status."""

    request: dict
    call_id: int
    called_at: datetime
    reply: Any
    refused: bool
    error: str | None


def call_and_store(
    requests: DataFrame,
    argument_column: str,
    service: RateLimitedService,
    table: ReplyTable,
    to_row: Callable[[CallResult], dict],
    is_rejection: Callable[[Any], bool] = lambda response: False,
) -> int:
    """Call the service with each request's `argument_column`, append the results to `table`, and return the count."""
    with passing_copies():
        pending_df, num_pending = stage_with_count(requests)
        if not num_pending:
            return 0
        # Partition and sort deterministically so that a retried task can resume from an offset.
        partitioned_df = pending_df.repartition(
            service.connections, *pending_df.columns
        ).sortWithinPartitions(*pending_df.columns)
        with table.journal() as journal:
            process_partition = _make_partition_caller(
                service, argument_column, journal, to_row, is_rejection
            )
            statuses = partitioned_df.mapInArrow(
                process_partition, "refused long, error string"
            ).collect()

    for status in statuses:
        if status.error:
            raise ServiceError(status.error)
    if sum(status.refused for status in statuses) == num_pending:
        raise ServiceError("the service refused every call")
    return num_pending


def _make_partition_caller(
    service: RateLimitedService,
    argument_column: str,
    journal: Journal,
    to_row: Callable[[CallResult], dict],
    is_rejection: Callable[[Any], bool],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that makes one partition's calls and yields a single status row.

    An error does not fail the task, because Spark would just retry it. Instead, the task stops making
    calls, and the other tasks stop after their current batch.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_journal = journal.of_task(TaskContext.get().partitionId())
        requests = (request for batch in batches for request in batch.to_pylist())
        calls = _iter_rate_limited_calls(
            service,
            islice(requests, task_journal.stored, None),
            argument_column,
            is_rejection,
        )
        num_rejected, error = 0, None
        while not task_journal.is_stopped() and (
            results := list(islice(calls, service.calls_per_batch))
        ):
            task_journal.append([to_row(result) for result in results])
            num_rejected += sum(result.refused for result in results)
            if error := results[-1].error:
                task_journal.stop_all()
        yield pa.record_batch(
            {"refused": [num_rejected], "error": pa.array([error], pa.string())}
        )

    return process_partition


def _iter_rate_limited_calls(
    service: RateLimitedService,
    requests: Iterator[dict],
    argument_column: str,
    is_rejection: Callable[[Any], bool],
) -> Iterator[CallResult]:
    """Yield one connection's results until an error. The first call is also delayed, so the limit holds across tasks."""
    interval = service.connections / service.calls_per_second
    next_call_at = time.monotonic() + interval
    consecutive_rejections = 0
    for request in requests:
        time.sleep(max(0.0, next_call_at - time.monotonic()))
        next_call_at = time.monotonic() + interval
        response, rejected, error = _try_call(
            service, request[argument_column], is_rejection
        )
        consecutive_rejections = consecutive_rejections + 1 if rejected else 0
        if rejected:
            next_call_at = max(
                next_call_at,
                time.monotonic()
                + service.backoff_seconds * 2 ** (consecutive_rejections - 1),
            )
        if consecutive_rejections >= service.most_refusals:
            error = f"the service refused {consecutive_rejections} calls in a row"
        yield CallResult(
            request, uuid4().int % 2**62, datetime.now(UTC), response, rejected, error
        )
        if error:
            return


def _try_call(
    service: RateLimitedService, value: str, is_rejection: Callable[[Any], bool]
) -> tuple[Any, bool, str | None]:
    try:
        response = service.call(value)
        return response, is_rejection(response), None
    except HTTPError as error:
        return None, error.code in REJECTED_STATUS_CODES, None
    except (OSError, HTTPException):
        return None, False, None
    except Exception as error:
        return None, False, f"{type(error).__name__}: {error}"
