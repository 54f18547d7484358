"""Tests for the REST API source, using stub transport functions. All hosts and credentials are fake."""

import io
import json
from dataclasses import replace
from unittest.mock import Mock
from urllib.parse import parse_qsl, urlsplit

import pytest

from headrace import Connectors, Definition, DefinitionError
from headrace.sources.rest.client import (
    Client,
    Connection,
    Credentials,
    Response,
    http_transport,
)
from headrace.sources.rest.endpoint import Endpoint
from headrace.sources.rest.live import LiveApi
from headrace.sources.rest.paging import paginator_from_settings
from headrace.sources.rest.recorded import RecordedApi
from headrace.storage.dataset import QUARANTINE
from tests.comparison import assert_rows_equal

BASE_URL = "https://api.example.test/v1"
BEARER_AUTH = {"type": "bearer", "token": "made-up"}
OAUTH2_AUTH = {
    "type": "oauth2_client_credentials",
    "access_token_url": "login",
    "client_id": "a",
    "client_secret": "b",
}
ITEM_COUNT = 601


def ok_response(body, **headers: str) -> Response:
    return Response(200, headers, json.dumps(body))


def paged_api(url: str, headers, form) -> Response:
    """Serve items 0 to 600, two per page, using the pagination type named in the URL path."""
    paginator_type = urlsplit(url).path.rpartition("/")[2]
    query = dict(parse_qsl(urlsplit(url).query))
    offset = int(
        query.get("offset") or query.get("cursor") or 2 * int(query.get("page", 1)) - 2
    )
    items = [{"id": number} for number in range(offset, min(offset + 2, ITEM_COUNT))]
    next_offset = offset + 2 if offset + 2 < ITEM_COUNT else None
    if paginator_type == "header_link":
        return ok_response(
            items, link=f'<?offset={next_offset}>; rel="next"' if next_offset else ""
        )
    links = {
        "next": next_offset and f"{BASE_URL}/{paginator_type}?offset={next_offset}",
        "cursors": {"next": next_offset},
    }
    return ok_response(
        {"data": items, "total": json.loads(query.get("total", "null")), **links}
    )


def refusing_api(url: str, headers, form) -> Response:
    return Response(403, {}, "")


def fetch(spark, transport, endpoint: Endpoint, slices=None):
    return LiveApi(spark, Client(transport=transport, first_wait=0)).fetch(
        endpoint, slices
    )


def run(
    worker,
    transport,
    entry: dict,
    *extra_entries: dict,
    login: dict | None = None,
    **settings,
):
    connectors = Connectors(
        api=lambda spark, login: LiveApi(spark, Client(login, transport, first_wait=0))
    )
    entries = [{"name": "items", "endpoint": "/items", **entry}, *extra_entries]
    config = {"base_url": f"{BASE_URL}/", "resources": entries, "max_connections": 3}
    definition = Definition(
        "api", "raw", "rest_api", config, login or {"api_key": "made-up"}, **settings
    )
    return replace(worker, connectors=connectors).run(definition)


def capture_requests(settings: dict, *responses: Response) -> list[tuple]:
    """Return the requests sent by a single `get` call that receives the given responses in order."""
    requests, pending_responses = [], list(responses)

    def transport(*request):
        requests.append(request)
        return pending_responses.pop(0)

    Connection(Client(Credentials.from_settings(settings), transport), BASE_URL).get(
        BASE_URL
    )
    assert not pending_responses
    return requests


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    delays = []
    monkeypatch.setattr("headrace.sources.rest.client.sleep", delays.append)
    return delays


@pytest.mark.parametrize(
    ("paginator", "params", "expected"),
    [
        ({"type": "header_link"}, {}, ITEM_COUNT),
        ({"type": "json_link"}, {}, ITEM_COUNT),
        ({"type": "cursor"}, {}, ITEM_COUNT),
        ({"type": "offset", "limit": 2}, {}, ITEM_COUNT),
        ({"type": "offset", "limit": 2}, {"total": 10**15}, ITEM_COUNT),
        ({"type": "offset", "limit": 2}, {"total": 40}, 40),
        ({"type": "page_number", "base_page": 1}, {"total": 20}, 40),
    ],
    ids=str,
)
def test_reads_each_page_exactly_once(spark, paginator, params, expected):
    endpoint = Endpoint(
        "items",
        f"{BASE_URL}/{paginator['type']}",
        params,
        paginator_from_settings(paginator),
    )
    items_df = (
        fetch(spark, paged_api, endpoint)
        .items()
        .selectExpr("page_no * 2 + item_no", "CAST(_doc:id AS INT)")
    )
    assert_rows_equal(items_df, [(number, number) for number in range(expected)])


def test_failed_collection_yields_no_items_and_does_not_affect_others(spark, frame):
    def api(url, headers, form):
        if "second" not in url:
            return ok_response([1], link=f'<{url}&second>; rel="next"')
        second_pages = {
            "fine": ok_response([2]),
            "looping": ok_response([], link=f'<{url}>; rel="next"'),
            "cut": Response(200, {}, "[2"),
        }
        return second_pages.get(
            dict(parse_qsl(urlsplit(url).query))["account"], Response(503, {}, "")
        )

    accounts_df = frame(
        "account string",
        [("fine",), ("fine",), ("looping",), ("cut",), ("down & out",)],
    )
    result = fetch(spark, api, Endpoint("items", BASE_URL), accounts_df)
    expected_outcomes = [
        ("complete", 2, 0),
        ("cycle", 2, 0),
        ("bad_body", 1, 0),
        ("http_error", 1, 4),
    ]
    assert_rows_equal(
        result.collections.select("outcome", "pages", "extra_attempts"),
        expected_outcomes,
    )
    assert_rows_equal(
        result.items().select("start_url"), [(f"{BASE_URL}?account=fine",)] * 2
    )


def test_request_includes_params_and_cursor_bound(worker):
    def echo(url, headers, form):
        query = dict(parse_qsl(urlsplit(url).query))
        return ok_response(
            [
                {
                    "id": 1,
                    "rev": int(query["since"]) + 1,
                    "url": url,
                    "login": headers["Authorization"],
                }
            ]
        )

    incremental = {"cursor_path": "rev", "initial_value": 5, "start_param": "since"}
    for _ in range(2):
        entry = {
            "params": {"q": "a&b", "all": True},
            "primary_key": "id",
            "incremental": incremental,
        }
        assert run(worker, echo, entry, disposition="merge").rows_loaded == 1
    items_df = (
        worker.warehouse.dataset("raw").read("items").select("rev", "url", "login")
    )
    assert_rows_equal(
        items_df, [(7, f"{BASE_URL}/items?q=a%26b&all=true&since=6", "Bearer made-up")]
    )


def test_failed_slice_is_quarantined_or_fails_run(worker):
    sliced_entry = {"slices": [{"account": "a"}]}
    assert (
        run(worker, refusing_api, {"fail_if_broken": True, **sliced_entry}).status
        == "failed"
    )
    assert run(worker, refusing_api, sliced_entry).status == "success"
    quarantine_df = worker.warehouse.dataset("raw").read(QUARANTINE)
    assert_rows_equal(
        quarantine_df.select("reason", "origin"),
        [("http_error", f"{BASE_URL}/items?account=a")],
    )


@pytest.mark.parametrize(
    "entry",
    [
        {"endpoint": "/json_link"},
        {"endpoint": "/header_link"},
        {"endpoint": "/header_link", "paginator": {"type": "offset", "limit": 2}},
    ],
    ids=["wrapped array and body link", "header link", "bare array by offset"],
)
def test_minimal_definition_loads_all_pages(worker, entry):
    run(worker, paged_api, entry).raise_if_failed()
    assert_rows_equal(
        worker.warehouse.dataset("raw").read("items").select("id"),
        zip(range(ITEM_COUNT)),
    )


def test_fetches_child_endpoint_per_parent_without_persisting_api_key(worker):
    def api(url, headers, form):
        parsed_url = urlsplit(url)
        if parsed_url.query != "key=made-up" or "gone" in parsed_url.path:
            return Response(404, {}, "")
        return ok_response(
            [{"id": "a b"}, {"id": "a b"}, {"id": "gone"}, {}]
            if parsed_url.path == "/v1/items"
            else [parsed_url.path]
        )

    parent_ref = {"type": "resolve", "resource": "items", "field": "id"}
    notes_entry = {
        "name": "notes",
        "endpoint": "/{kind}/{id}/notes",
        "params": {"id": parent_ref, "kind": "items"},
    }
    login = {
        "auth": {
            "type": "api_key",
            "name": "key",
            "api_key": "made-up",
            "location": "query",
        }
    }
    run(worker, api, {}, notes_entry, login=login).raise_if_failed()
    dataset = worker.warehouse.dataset("raw")
    assert_rows_equal(
        dataset.read("notes").select("_parent_id", "value"),
        [("a b", "/v1/items/a%20b/notes")],
    )
    assert_rows_equal(
        dataset.read(QUARANTINE).select("origin"), [(f"{BASE_URL}/items/gone/notes",)]
    )
    assert "made-up" not in str(
        [dataset.read(name).collect() for name in dataset.table_names()]
    )
    assert "cycle" in run(worker, api, {"params": {"id": parent_ref}}).error_message


def test_each_slice_resumes_from_its_own_watermark(worker, frame):
    def api(url, headers, form):
        query = dict(parse_qsl(urlsplit(url).query))
        return ok_response(
            [
                {"id": 1, "rev": int(query["since"]) + step}
                for step in (-1, 0, int(query["pace"]))
            ]
        )

    frame("pace int", [(1,), (100,)]).createOrReplaceTempView("paces")
    incremental = {
        "cursor_path": "rev",
        "initial_value": 5,
        "start_param": "since",
        "per_slice": True,
    }
    for _ in range(2):
        run(
            worker,
            api,
            {"slices": "paces", "primary_key": "id", "incremental": incremental},
        ).raise_if_failed()
    assert_rows_equal(
        worker.warehouse.dataset("raw").read("items").select("rev"),
        zip([5, 6, 7, 5, 105, 205]),
    )


def test_merge_without_primary_key_deduplicates_records_and_child_rows(worker):
    for _ in range(2):
        run(
            worker,
            lambda *request: ok_response([{"xs": [1]}, {"xs": [1]}, {"xs": [2]}]),
            {},
            disposition="merge",
        )
    assert_rows_equal(
        worker.warehouse.dataset("raw").read("items__xs").select("value", "_load_seq"),
        [(1, 2), (2, 2)],
    )


@pytest.mark.parametrize(
    ("token", "outcome"), [("made-up", "complete"), ("another", "http_error")]
)
def test_recorded_api_requires_matching_request_headers(frame, token, outcome):
    schema = """response_id long, batch_no int, resource string, url string, status_code int, link_header string,
                 body string, request_headers map<string, string>"""
    exchanges_df = frame(
        schema,
        [
            (
                1,
                1,
                "items",
                BASE_URL,
                200,
                None,
                "[1]",
                {"Authorization": "Bearer made-up"},
            )
        ],
    )
    api = RecordedApi(
        exchanges_df, client=Client(Credentials.from_settings({"api_key": token}))
    )
    assert_rows_equal(
        api.fetch(Endpoint("items", BASE_URL)).collections.select("outcome"),
        [(outcome,)],
    )


def test_auth_error_fails_run_without_truncating_table(worker):
    run(worker, lambda *request: ok_response([{"id": 1}]), {}, disposition="replace")
    report = run(worker, refusing_api, {}, disposition="replace")
    assert report.status == "failed" and "http_error" in report.error_message
    assert_rows_equal(
        worker.warehouse.dataset("raw").read("items").select("id"), [(1,)]
    )


@pytest.mark.parametrize(
    ("settings", "sent"),
    [
        ({}, {}),
        ({"api_key": "short"}, {"Authorization": "Bearer short"}),
        (
            {"api_key": "short", "auth": BEARER_AUTH},
            {"Authorization": "Bearer made-up"},
        ),
        ({"api_key": "short", "auth": {}, "headers": {"X-Team": 7}}, {"X-Team": "7"}),
        (
            {"auth": {"type": "http_basic", "username": "a", "password": "b"}},
            {"Authorization": "Basic YTpi"},
        ),
        (
            {"auth": {"type": "api_key", "name": "X-Key", "api_key": "made-up"}},
            {"X-Key": "made-up"},
        ),
    ],
)
def test_sends_credentials_as_headers(settings, sent):
    assert capture_requests(settings, ok_response([])) == [
        (BASE_URL, {"Accept": "application/json", **sent}, None)
    ]


def test_strips_credentials_on_cross_host_redirect():
    redirect = Response(302, {"location": "https://elsewhere.example.test/"}, "")
    _, (_, headers, _) = capture_requests(
        {"auth": BEARER_AUTH, "headers": {"X-Team": "t"}}, redirect, ok_response([])
    )
    assert list(headers) == ["Accept"]


def test_reuses_access_token_until_unauthorized(waits):
    token_responses = [
        ok_response({"access_token": token}) for token in ("first", "second")
    ]
    requests = capture_requests(
        {"auth": OAUTH2_AUTH},
        token_responses[0],
        Response(500, {}, ""),
        Response(401, {}, ""),
        token_responses[1],
        ok_response([]),
    )
    tokens = [
        headers["Authorization"] for url, headers, _ in requests if url == BASE_URL
    ]
    assert tokens == ["Bearer first", "Bearer first", "Bearer second"]
    assert (
        requests[0][2] == b"grant_type=client_credentials&client_id=a&client_secret=b"
    )


def test_uses_exponential_backoff_unless_retry_after_is_set(waits):
    capture_requests(
        {},
        Response(None, {}, None),
        Response(502, {}, ""),
        Response(429, {"retry-after": "60"}, ""),
        ok_response([]),
    )
    assert waits == [1, 2, 60]


def test_http_transport_sends_request_and_parses_response(monkeypatch):
    response_head = b"HTTP/1.1 429 Slow\r\nLink: <a>\r\nLINK: <b>\r\nContent-Type: text/json; charset=latin-1\r\n\r\n"
    mock_socket = Mock(
        makefile=lambda mode: io.BytesIO(response_head + '"é"'.encode("latin-1"))
    )
    monkeypatch.setattr("socket.create_connection", lambda *args: mock_socket)
    response = http_transport(
        "http://api.example.test/items?q=1", {"X-Team": "t"}, None
    )
    assert (response.status, response.headers["link"], response.text) == (
        429,
        "<a>, <b>",
        '"é"',
    )
    (raw_request,) = mock_socket.sendall.call_args.args
    assert (
        raw_request.startswith(b"GET ")
        and b"/items?q=1 HTTP/1.1" in raw_request
        and b"X-Team: t" in raw_request
    )


def test_http_transport_rejects_file_urls():
    assert http_transport(f"file://{__file__}", {}, None).status is None


@pytest.mark.parametrize(
    "paginator",
    ["unheard_of", {"type": "offset"}, {"type": "offset", "limit": 0}, {"limit": 5}],
)
def test_rejects_invalid_paginator_settings(paginator):
    with pytest.raises(DefinitionError, match="paginator"):
        paginator_from_settings(paginator)
