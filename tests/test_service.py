"""Tests for retries, backoff and rate limiting. The service, its URL and its replies are fake."""

from contextlib import nullcontext
from itertools import pairwise
from types import SimpleNamespace

import pytest

from gridfence.converters.journal import ServiceJournal
from gridfence.converters.live import LiveService
from gridfence.converters.recorded import RecordedService
from gridfence.converters.service import RetryPolicy, ServiceConverter, look_up
from gridfence.jobs.enrich import enrich, failed_pairs
from gridfence.plans.lookups import service_run_audit_log
from gridfence.streaming.lookups import BackloggedLookups
from tests.tables import at, rows, write_tables

URL = "https://converter.invalid/lookup"
VALID_BODY = '{"status": "ok", "latitude": 51.25, "longitude": "-0.5"}'
ERROR_BODY = '{"status": "error"}'
LIVE_ONLY_COLUMNS = ["requested_at", "elapsed_ms", "body", "client_error"]

# Responses to successive requests, keyed by easting. None simulates a timeout.
SCRIPTED_RESPONSES = {
    1: [(200, VALID_BODY)],
    2: [None, (503, VALID_BODY), (200, VALID_BODY)],
    3: [(200, ERROR_BODY), (200, ERROR_BODY), (200, ERROR_BODY), (200, VALID_BODY)],
    4: [(200, "<html>wait</html>"), (200, VALID_BODY)],
    5: [None, None, None],
}


def make_scripted_service(marker_dir, delays):
    """Build a LiveService with a stub session that counts each pair's requests in marker files."""
    responses, expected_url = SCRIPTED_RESPONSES, URL

    def get(url, params, timeout):
        assert (url, params["northing"], timeout) == (expected_url, 9, 2.5)
        attempt_index = len(list(marker_dir.glob(f"{params['easting']}_*")))
        (marker_dir / f"{params['easting']}_{attempt_index}").touch()
        reply = responses[params["easting"]][attempt_index]
        if reply is None:
            raise TimeoutError("too slow")
        return SimpleNamespace(status_code=reply[0], text=reply[1])

    return LiveService(
        URL,
        timeout_s=2.5,
        pause_s=0,
        open_session=lambda: nullcontext(SimpleNamespace(get=get)),
        clock=SimpleNamespace(now=lambda: 0.0, sleep=delays.append),
    )


@pytest.fixture
def pairs(spark):
    return spark.range(1, 6).selectExpr("id AS easting", "9L AS northing")


def test_failures_are_retried_with_exponential_backoff(pairs, tmp_path):
    delays = []
    replies_df = look_up(pairs, make_scripted_service(tmp_path, delays))
    assert rows(
        replies_df, "easting", "attempts", "wait_seconds", "outcome", "longitude"
    ) == [
        (1, 1, 0, "ok", -0.5),
        (2, 3, 3, "ok", -0.5),
        (3, 3, 3, "refused", None),
        (4, 2, 1, "ok", -0.5),
        (5, 3, 3, "no_reply", None),
    ]
    assert delays == [1, 2]
    assert replies_df.count() == 5
    assert len(list(tmp_path.iterdir())) == 1 + 3 + 3 + 2 + 3


def test_backoff_stops_once_all_pairs_succeed(pairs, tmp_path):
    delays = []
    policy = RetryPolicy(max_attempts=5, backoff_s=0.5)
    look_up(
        pairs.filter("easting IN (1, 4)"),
        make_scripted_service(tmp_path, delays),
        policy,
    )
    assert delays == [0.5]


@pytest.mark.parametrize("attempts", [1, 2])
def test_recorded_service_matches_live_service(
    pairs, warehouse_with, tmp_path, attempts
):
    replies = [
        (10 * index + easting, easting, 9, at(-index), status, 5, body)
        for easting, responses in SCRIPTED_RESPONSES.items()
        for index, (status, body) in enumerate(
            reply or (None, None) for reply in responses
        )
    ]
    recorded_service = RecordedService(
        warehouse_with(lookup_replies=replies).read("lookup_replies")
    )
    live_rows, replayed_rows = (
        rows(
            look_up(pairs, client, RetryPolicy(attempts)).drop(
                "reply_id", *LIVE_ONLY_COLUMNS
            )
        )
        for client in (make_scripted_service(tmp_path, []), recorded_service)
    )
    assert live_rows == replayed_rows


def test_run_records_underlying_errors_and_retries(warehouse_with, tmp_path):
    warehouse = warehouse_with(captures=[(n, 1, n, 9) for n in SCRIPTED_RESPONSES])
    journal = ServiceJournal(warehouse)
    summary = enrich(
        warehouse,
        ServiceConverter(make_scripted_service(tmp_path, []), journal=journal),
    )
    assert (summary.request_count, summary.retry_count, summary.backoff_seconds) == (
        12,
        7,
        10,
    )
    failures = rows(
        failed_pairs(warehouse).read(),
        "easting",
        "error",
        "http_status",
        "client_error",
    )
    assert failures == [
        (3, "refused", 200, None),
        (5, "no_reply", None, "TimeoutError: too slow"),
    ]
    for _ in range(2):
        journal.load_audit()
        retries = rows(
            journal.audit.read().filter("easting = 2"),
            "run_no",
            "attempt_no",
            "message",
        )
        assert retries == [(1, 1, "TimeoutError: too slow"), (1, 2, "HTTP error 503")]


def test_live_run_saves_and_logs_about_every_fifty_pairs(spark, warehouse_with):
    reply = SimpleNamespace(status_code=200, text=VALID_BODY)
    session = SimpleNamespace(get=lambda url, params, timeout: reply)
    service = LiveService(URL, pause_s=0, open_session=lambda: nullcontext(session))
    warehouse = warehouse_with(captures=[(n, 1, n, 9) for n in range(140)])
    enrich(warehouse, ServiceConverter(service, journal=ServiceJournal(warehouse)))
    save_events_df = spark.read.json(f"{warehouse.store.path}/logs/service/*").filter(
        "event = 'save'"
    )
    assert save_events_df.selectExpr("count(*)", "sum(converted)").first() == (3, 140)


def test_audit_log_records_cause_of_each_failed_request(spark, tmp_path):
    bodies = {
        1: ['{"status": "ok"}', VALID_BODY + " x", ERROR_BODY, VALID_BODY],
        2: ["", VALID_BODY],
        3: [None, "{}"],
    }
    replies = [
        (easting, body) for easting, responses in bodies.items() for body in responses
    ]
    data_dir = write_tables(
        tmp_path,
        captures=[
            (n, 1, easting, 9) for n, easting in enumerate([1, 2, 3, None, None])
        ],
        lookup_replies=[
            (n, easting, 9, at(0), 200, 1, body)
            for n, (easting, body) in enumerate(replies)
        ],
    )
    audit_df = service_run_audit_log(spark, data_dir)
    assert rows(audit_df.drop("northing", "message")) == [
        (None, 0, "error", "null_coordinate", 0, None, None, None),
        (1, 1, "warning", "bad_position", 1, 0, 200, '{"status": "ok"}'),
        (1, 2, "warning", "bad_body", 2, 1, 200, VALID_BODY + " x"),
        (1, 3, "error", "refused", 0, 2, 200, ERROR_BODY),
        (2, 1, "warning", "bad_body", 1, 4, 200, ""),
        (3, 1, "warning", "bad_body", 1, 6, 200, None),
        (3, 2, "warning", "refused", 2, 7, 200, "{}"),
        (3, 3, "error", "no_reply", 0, None, None, None),
    ]
    assert rows(audit_df.filter("reply_id = 2"), "message") == [
        ("refused with the status 'error'",)
    ]


@pytest.mark.parametrize(
    ("limit", "made"), [(1, [1, 2, 2, 2, 2]), (3, [1, 3, 4, 2, 4])]
)
def test_drain_request_counts_match_requests_sent(
    pairs, warehouse_with, tmp_path, limit, made
):
    job = BackloggedLookups(
        warehouse_with(), make_scripted_service(tmp_path, []), RetryPolicy(1)
    )
    job.save_batch(pairs, batch_id=0)
    job.drain(limit)
    assert rows(job.result(), "easting", "requests_made") == list(
        zip(SCRIPTED_RESPONSES, made)
    )
    assert [
        len(list(tmp_path.glob(f"{easting}_*"))) for easting in SCRIPTED_RESPONSES
    ] == made


def test_drain_stops_on_success_or_when_recorded_replies_are_exhausted(
    pairs, warehouse_with
):
    statuses = [(1, 503)] * 999 + [(1, 200)] * 2 + [(2, 503)] * 40
    replies = [
        (n, easting, 9, at(0), code, 1, VALID_BODY)
        for n, (easting, code) in enumerate(statuses)
    ]
    warehouse = warehouse_with(lookup_replies=replies)
    job = BackloggedLookups(
        warehouse, RecordedService(warehouse.read("lookup_replies"))
    )
    job.save_batch(pairs.filter("easting <= 3"), batch_id=0)
    job.drain()
    result_rows = rows(job.result(), "easting", "reply_id", "requests_made")
    assert result_rows == [(1, 999, 1000), (2, None, 40), (3, None, 4)]


def test_rate_limit_applies_across_all_tasks(spark):
    pause_s = 0.1
    reply = SimpleNamespace(status_code=200, text=VALID_BODY)
    session = SimpleNamespace(get=lambda url, params, timeout: reply)
    service = LiveService(
        URL, pause_s=pause_s, open_session=lambda: nullcontext(session)
    )
    replies_df = service.send(
        spark.range(20).selectExpr("id AS easting", "id AS northing")
    )
    request_times = [ts.timestamp() for (ts,) in rows(replies_df, "requested_at")]
    assert len(request_times) == 20
    assert request_times[-1] - request_times[0] > 18 * pause_s


def test_minimum_request_interval_is_enforced_regardless_of_latency(spark):
    clock = SimpleNamespace(time=0.0)
    clock.now = lambda: clock.time
    clock.sleep = lambda seconds: setattr(clock, "time", clock.time + seconds)

    def get(url, params, timeout):
        clock.sleep(params["easting"] % 7 * 0.13)
        return SimpleNamespace(status_code=200, text="")

    session = SimpleNamespace(get=get)
    service = LiveService(URL, open_session=lambda: nullcontext(session), clock=clock)
    replies_df = service.send(
        spark.range(500).selectExpr("id AS easting", "id AS northing")
    )
    request_times = [ts.timestamp() for (ts,) in rows(replies_df, "requested_at")]
    assert min(
        later - earlier for earlier, later in pairwise(request_times)
    ) == pytest.approx(0.1)


@pytest.mark.parametrize(
    "build",
    [
        lambda: RetryPolicy(max_attempts=0),
        lambda: RetryPolicy(backoff_s=-1),
        lambda: LiveService("converter"),
        lambda: LiveService(URL, lanes=0),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()
