import io
import os
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from uuid import uuid4

import pyarrow as pa
import pytest

from rentfold.operators import remote_calls
from rentfold.operators.geocoding import extract_first_candidates
from rentfold.operators.remote_calls import RateLimitedService, ServiceError
from rentfold.plans.geocoding import call_geocoder, upsert_responses, open_lookup
from rentfold.plans.refine import refine
from rentfold.schemas import (
    GEOCODE_LOOKUP_SCHEMA,
    GEOCODER_RESPONSES_SCHEMA,
    RAW_LISTINGS_SCHEMA,
)
from rentfold.sources import geocoder
from rentfold.sources.journals import ReplyTable
from rentfold.sources.lake import Lake
from tests.compare import assert_same_rows, collect_rows
from tests.faults import read_data_files, stop_in_swap
from tests.rows import (
    DEFAULT_ADDRESS,
    make_geocode_response_body,
    make_df,
    make_timestamp,
    make_raw_listing,
    write_rows,
)

ADDRESSES = [f"Rua {number}, Vila B" for number in range(24)]


def make_recording_geocoder(
    call_log: Path, error_type: type[Exception] | None = None, failing_address: str = ""
):
    """Return a fake geocoder that logs each call to a file, because it runs in worker processes."""
    bodies = {
        a: make_geocode_response_body((-19.6 + n / 1000, -49.4 - n / 1000))
        for n, a in enumerate(ADDRESSES)
    }

    def geocode(address: str) -> str:
        with call_log.open("a") as log_file:
            log_file.write(f"{address}\n")
        if address == failing_address:
            raise error_type("made-up failure")
        return bodies[address]

    return geocode


@pytest.fixture
def journal(tmp_path) -> Path:
    return tmp_path / "calls.txt"


@pytest.fixture
def ask(spark, tmp_path):
    listings_df = make_df(
        spark,
        [(a,) for a in [*ADDRESSES * 3, DEFAULT_ADDRESS, "", None]],
        "address string",
    )
    lookup_df = make_df(
        spark, [(DEFAULT_ADDRESS, 0, None, None)], GEOCODE_LOOKUP_SCHEMA
    )
    return lambda service: call_geocoder(
        listings_df, lookup_df, str(tmp_path / "answers"), service
    )


def test_requests_each_unknown_address_once_within_rate_limit(ask, journal):
    service = RateLimitedService(
        make_recording_geocoder(journal), calls_per_second=20, connections=2
    )
    ask(service)
    timestamps = sorted(row[2] for row in collect_rows(ask(service)))
    assert sorted(journal.read_text().splitlines()) == sorted(ADDRESSES)
    assert all(
        (last - first).total_seconds() > 0.45
        for first, last in zip(timestamps, timestamps[12:])
    )


def test_failed_call_is_stored_and_retried_on_next_run(ask, journal):
    first_run_df = ask(
        RateLimitedService(
            make_recording_geocoder(journal, TimeoutError, ADDRESSES[5]), 1000
        )
    )
    assert [row[1] for row in collect_rows(first_run_df) if row[3] is None] == [
        ADDRESSES[5]
    ]
    ask(RateLimitedService(make_recording_geocoder(journal), 1000))
    assert journal.read_text().splitlines()[len(ADDRESSES) :] == [ADDRESSES[5]]


def test_rerun_after_job_failure_repeats_only_failed_call(ask, journal):
    with pytest.raises(ServiceError, match="made-up failure"):
        ask(
            RateLimitedService(
                make_recording_geocoder(journal, RuntimeError, ADDRESSES[2]), 1000
            )
        )
    responses_df = ask(RateLimitedService(make_recording_geocoder(journal), 1000))
    assert sorted(journal.read_text().splitlines()) == sorted(
        [*ADDRESSES, ADDRESSES[2]]
    )
    assert sorted(row[1] for row in collect_rows(responses_df) if row[3]) == sorted(
        ADDRESSES
    )


def test_rerun_after_worker_crash_repeats_one_batch_per_connection(
    spark, journal, tmp_path
):
    addresses = [(f"Rua {number}, Vila B",) for number in range(400)]
    body = make_geocode_response_body((-19.6, -49.4))

    def geocode(address: str) -> str:
        with journal.open("a") as log_file:
            log_file.write(f"{address}\n")
        if (
            len(journal.read_text().splitlines()) >= 353
            and not journal.with_suffix(".killed").exists()
        ):
            journal.with_suffix(".killed").touch()
            os._exit(1)
        return body

    service = RateLimitedService(geocode, 1000, connections=2)
    run_geocoder = lambda: call_geocoder(
        make_df(spark, addresses, "address string"),
        make_df(spark, [], GEOCODE_LOOKUP_SCHEMA),
        str(tmp_path / "answers"),
        service,
    )
    with pytest.raises(Exception, match="Python worker"):
        run_geocoder()
    assert sorted(row[1:2] for row in collect_rows(run_geocoder())) == sorted(addresses)
    assert (
        len(journal.read_text().splitlines())
        <= 400 + 1.5 * service.connections * service.calls_per_batch
    )


def test_job_and_file_counts_do_not_grow_with_call_count(spark, tmp_path):
    body = make_geocode_response_body((-19.6, -49.4))
    sc = spark.sparkContext
    job_counts = []
    for num_calls in (10, 3000):
        listings_df = spark.range(num_calls).selectExpr("string(id) AS address")
        output_dir = tmp_path / f"{num_calls} calls, 100%"
        job_group = uuid4().hex
        sc.setJobGroup(job_group, "calls")
        responses_df = call_geocoder(
            listings_df,
            make_df(spark, [], GEOCODE_LOOKUP_SCHEMA),
            str(output_dir),
            RateLimitedService(lambda _: body, 1e6),
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert (
            responses_df.select("address").distinct().count()
            == responses_df.count()
            == num_calls
        )
        assert (
            len(read_data_files(output_dir))
            == len(list(output_dir.rglob("*.parquet")))
            == 1
        )
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    # Adaptive query execution may skip a stage or two, depending on which finishes first.
    assert job_counts[1] <= job_counts[0] + 2


def test_retried_task_resumes_after_last_stored_batch(spark, tmp_path, monkeypatch):
    requested_addresses = []

    def geocode(address: str) -> str:
        requested_addresses.append(address)
        if len(requested_addresses) == 13:
            raise SystemExit("made-up loss of the executor")
        return "{}"

    monkeypatch.setattr(
        remote_calls.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    table = ReplyTable(spark, str(tmp_path), GEOCODER_RESPONSES_SCHEMA)
    with table.journal() as journal:
        process_partition = remote_calls._make_partition_caller(
            RateLimitedService(geocode, 1e6, calls_per_batch=5),
            "address",
            journal,
            lambda call: call.request,
            lambda _: False,
        )
        with pytest.raises(SystemExit):
            list(process_partition([pa.record_batch({"address": ADDRESSES})]))
        list(process_partition([pa.record_batch({"address": ADDRESSES})]))
    assert requested_addresses == ADDRESSES[:13] + ADDRESSES[10:]
    assert_same_rows(
        table.read().select("address"), [(address,) for address in ADDRESSES]
    )


@pytest.mark.parametrize("moves", [0, 1])
def test_interrupted_journal_commit_causes_no_data_loss_or_duplicates(
    ask, journal, moves
):
    service = RateLimitedService(make_recording_geocoder(journal), 1000)
    with stop_in_swap(moves):
        ask(service)
    assert sorted(row[1] for row in collect_rows(ask(service))) == sorted(ADDRESSES)
    assert sorted(journal.read_text().splitlines()) == sorted(ADDRESSES)


@pytest.mark.parametrize("in_the_body", [False, True])
def test_repeated_rejections_trigger_backoff_then_fail_job(
    spark, ask, tmp_path, in_the_body
):
    denied_body = make_geocode_response_body(status="REQUEST_DENIED")

    def reject_request(address: str) -> str:
        if in_the_body:
            return denied_body
        raise HTTPError(address, 403, "Forbidden", None, None)

    with pytest.raises(ServiceError, match="refused 5 calls in a row"):
        ask(
            RateLimitedService(
                reject_request, 1000, connections=1, backoff_seconds=0.05
            )
        )
    timestamps = sorted(
        row[2] for row in collect_rows(spark.read.parquet(str(tmp_path / "answers")))
    )
    assert (
        len(timestamps) == 5
        and (timestamps[-1] - timestamps[0]).total_seconds() >= 0.75
    )


def test_parses_responses_with_duplicate_json_keys(spark):
    fields = make_geocode_response_body((-19.5, -49), (1, 2))[1:-1]
    bodies = [
        f'{{"x":1,"x":2,{fields}}}',
        f'{{"x":1,"x":2,{fields}}} trailing',
        f'{{"x":1,"x":2,{fields}',
        '{"status":"NO","status":"OK","results":[{"geometry":{"location":{"lat":"1","lng":2,"lng":3}}}]}',
        '{"x":{"y":1,"y":2},"status":7}',
    ]
    candidates_df = extract_first_candidates(
        make_df(spark, list(enumerate(bodies)), "request_id long, body string")
    )
    null_fields = (None,) * 4
    assert_same_rows(
        candidates_df,
        [
            (0, "OK", 2, -19.5, -49.0),
            (1, *null_fields),
            (2, *null_fields),
            (3, "OK", 1, None, 3.0),
            (4, None, 0, None, None),
        ],
    )


def test_address_spelling_variants_match_without_geocoder_calls(
    spark, tmp_path, journal
):
    lookup_rows = [(DEFAULT_ADDRESS, 0, -19.7, -49.5)]
    rows = [
        make_raw_listing(1000 + n, address, 40 + n)
        for n, address in enumerate(
            [DEFAULT_ADDRESS.upper(), "Rua Az, Vila B, Porto C", ADDRESSES[0]]
        )
    ]
    bronze_path = write_rows(tmp_path / "bronze.parquet", rows, RAW_LISTINGS_SCHEMA)
    lookup_path = write_rows(
        tmp_path / "lookup.parquet", lookup_rows, GEOCODE_LOOKUP_SCHEMA
    )
    lake = Lake(str(tmp_path / "lake"), f"test_{uuid4().hex}.listings")
    assert refine(spark, bronze_path, lookup_path, lake, tolerant=True).count() == 0
    assert collect_rows(spark.read.parquet(lake.unmatched)) == [(ADDRESSES[0],)]
    served_df = refine(
        spark,
        bronze_path,
        lookup_path,
        lake,
        RateLimitedService(make_recording_geocoder(journal), 1000),
        tolerant=True,
    )
    assert_same_rows(
        served_df.select("price", "latitude", "neighborhood"),
        [(1000, -19.7, " Vila B"), (1001, -19.7, " Vila B"), (1002, -19.6, " Vila B")],
    )
    assert journal.read_text().splitlines() == ADDRESSES[:1]


def test_stale_and_duplicate_responses_do_not_overwrite_newer_ones(spark, tmp_path):
    seed_df = make_df(
        spark,
        [
            (DEFAULT_ADDRESS, 0, 9.0, 9.0),
            (DEFAULT_ADDRESS, 1, 8.0, 8.0),
            ("other", 0, 7.0, 7.0),
        ],
        GEOCODE_LOOKUP_SCHEMA,
    )
    newer = (2, DEFAULT_ADDRESS, make_timestamp(2), make_geocode_response_body((2, 2)))
    older = (1, DEFAULT_ADDRESS, make_timestamp(1), make_geocode_response_body((1, 1)))
    for response in (newer, newer, older):
        lookup = open_lookup(seed_df, str(tmp_path))
        merged_df = upsert_responses(
            make_df(spark, [response], GEOCODER_RESPONSES_SCHEMA), lookup
        )
        assert_same_rows(
            merged_df.drop("answered_at"),
            [(DEFAULT_ADDRESS, 0, 2.0, 2.0, 2), ("other", 0, 7.0, 7.0, None)],
        )


def test_refine_geocodes_new_addresses(spark, tmp_path, journal):
    rows = [
        make_raw_listing(1000 + n, address, 40 + n)
        for n, address in enumerate(ADDRESSES)
    ]
    bronze_path = write_rows(tmp_path / "bronze.parquet", rows, RAW_LISTINGS_SCHEMA)
    lake = Lake(str(tmp_path / "lake"), f"test_{uuid4().hex}.listings")
    for _ in range(2):
        served_df = refine(
            spark,
            bronze_path,
            str(tmp_path / "none"),
            lake,
            RateLimitedService(make_recording_geocoder(journal), 1000),
        )
        assert (
            served_df.count() == len(journal.read_text().splitlines()) == len(ADDRESSES)
        )


def test_http_geocoder_encodes_address_and_reads_api_key_from_env(monkeypatch):
    requested_urls = []
    monkeypatch.setattr(
        geocoder,
        "urlopen",
        lambda url, timeout: requested_urls.append(url) or io.BytesIO(b"{}"),
    )
    # Dummy API key for this test.
    monkeypatch.setenv("GEOCODER_KEY", "not-a-key")
    assert (
        geocoder.HttpGeocoder("https://geocoder.example/json", "GEOCODER_KEY")(
            "Rua É & B"
        )
        == "{}"
    )
    assert requested_urls == [
        "https://geocoder.example/json?address=Rua+%C3%89+%26+B&key=not-a-key"
    ]

    geocoder.HttpGeocoder("https://geocoder.example/json?region=br")("Rua A")
    assert requested_urls[1:] == [
        "https://geocoder.example/json?region=br&address=Rua+A"
    ]
