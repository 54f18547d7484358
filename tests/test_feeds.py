"""Compare the jobs over recorded API feeds and patches with plain Python reference implementations."""

import json
from collections import defaultdict
from urllib.parse import quote, urljoin

import pyarrow.parquet as pq
import pytest

from headrace.functions.urls import resolve_url_sql
from headrace.jobs import feeds, merges
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def recordings(folder) -> dict[str, dict[int, dict[str, dict]]]:
    """Return the latest recorded response for each resource, batch and URL."""
    responses = defaultdict(lambda: defaultdict(dict))
    for attempt in (
        pq.read_table(f"{folder}/api_feeds.parquet").sort_by("response_id").to_pylist()
    ):
        responses[attempt["resource"]][attempt["batch_no"]][attempt["url"]] = (
            attempt | {"body": try_parse_json(attempt["body"])}
        )
    return responses


def try_parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def get_typed_value(value, path: str, *allowed_types: type):
    for key in filter(None, path.split(".")):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) in allowed_types else None


def header_link(page: dict) -> str | None:
    links = (link.split(">") for link in (page["link_header"] or "").split("<")[1:])
    return next(
        (target for target, relation in links if 'rel="next"' in relation), None
    )


def collect_paginated_items(
    responses: dict[str, dict],
    url: str,
    get_next_url,
    get_items=lambda body: get_typed_value(body, "", list),
) -> list[tuple]:
    """Return (page_no, item_no, item) for each item in a collection, or an empty list if pagination does not complete."""
    results, visited = [], []
    while url:
        page = responses.get(url)
        if (
            url in visited
            or not page
            or page["status_code"] != 200
            or (items := get_items(page["body"])) is None
        ):
            return []
        results += [(len(visited), item_no, item) for item_no, item in enumerate(items)]
        visited.append(url)
        url = get_next_url(page)
    return results


def collections(batches: dict[int, dict], is_start_url):
    return (
        (batch_no, responses, url)
        for batch_no, responses in batches.items()
        for url in responses
        if is_start_url(url)
    )


def counted_on(page: dict, step: int) -> tuple[str, int]:
    url_prefix, _, current_value = page["url"].rpartition("=")
    return f"{url_prefix}={int(current_value) + step}", int(current_value)


def test_token_and_body_link_pagination(spark, folder, recordings):
    def get_token_url(page):
        token = get_typed_value(page["body"], "meta.next_cursor", str)
        return (
            token
            and f"{page['url'].partition('&cursor=')[0]}&cursor={quote(token, safe='')}"
        )

    def get_link_url(page):
        return (link := get_typed_value(page["body"], "next", str)) and urljoin(
            page["url"], link
        )

    expected = [
        (
            batch_no,
            resource,
            url,
            *position,
            get_typed_value(item, "id", int),
            get_typed_value(item, "label", str),
            get_typed_value(item, "amount", int),
        )
        for resource, get_next_url in {
            "activities": get_token_url,
            "payouts": get_link_url,
        }.items()
        for batch_no, responses, url in collections(
            recordings[resource], lambda url: "&cursor=" not in url
        )
        for *position, item in collect_paginated_items(
            responses,
            url,
            get_next_url,
            lambda body: get_typed_value(body, "data", list),
        )
    ]
    assert_rows_equal(feeds.rest_token_load(spark, folder), expected)


def test_page_number_pagination(spark, folder, recordings):
    expected = []
    for batch_no, responses, url in collections(
        recordings["articles"], lambda url: url.endswith("&page=1")
    ):

        def get_next_url(
            page,
            total_pages=get_typed_value(responses[url]["body"], "total_pages", int),
        ):
            next_url, current_page_no = counted_on(page, 1)
            return (
                page["body"]["items"]
                and (total_pages is None or current_page_no < total_pages)
                and next_url
            )

        for page_no, item_no, item in collect_paginated_items(
            responses,
            url,
            get_next_url,
            lambda body: get_typed_value(body, "items", list),
        ):
            price = get_typed_value(item, "price", int, float)
            fields = (
                get_typed_value(item, "id", int),
                get_typed_value(item, "title", str),
                None if price is None else float(price),
            )
            expected.append((batch_no, url, page_no + 1, item_no, *fields))
    assert_rows_equal(feeds.rest_page_number_load(spark, folder), expected)


def test_autodetects_records_and_next_links(spark, folder, recordings):
    def detect_items(body):
        known_arrays = [
            items
            for path in ("", "data", "items", "results")
            if (items := get_typed_value(body, path, list)) is not None
        ]
        arrays = [
            value
            for value in (get_typed_value(body, "", dict) or {}).values()
            if isinstance(value, list)
        ]
        return (
            known_arrays[0] if known_arrays else arrays[0] if len(arrays) == 1 else None
        )

    def get_next_url(page):
        links = [
            header_link(page),
            *(
                get_typed_value(page["body"], path, str)
                for path in ("next", "links.next", "paging.next")
            ),
        ]
        return next((urljoin(page["url"], link) for link in links if link), None)

    expected = [
        (
            batch_no,
            url,
            *position,
            get_typed_value(item, "id", int),
            get_typed_value(item, "subject", str),
        )
        for batch_no, responses, url in collections(
            recordings["memos"], lambda url: "&after=" not in url
        )
        for *position, item in collect_paginated_items(
            responses, url, get_next_url, detect_items
        )
    ]
    assert_rows_equal(feeds.rest_autodetect_load(spark, folder), expected)


def test_loads_dependent_endpoint_for_each_parent(spark, folder, recordings):
    parent_keys = {
        (batch_no, get_typed_value(item, "id", int))
        for batch_no, responses, url in collections(
            recordings["projects"], lambda url: url.endswith("&count=5&start=1")
        )
        for *_, item in collect_paginated_items(
            responses, url, lambda page: page["body"] and counted_on(page, 5)[0]
        )
    }
    url_template = (
        "https://api.velmora.example/v1/projects/{}/tasks?api_key=fake-9d8e7f"
    )
    expected = [
        (
            batch_no,
            project_id,
            *position,
            get_typed_value(item, "id", int),
            get_typed_value(item, "title", str),
            get_typed_value(item, "done", bool),
        )
        for batch_no, project_id in parent_keys
        for *position, item in collect_paginated_items(
            recordings["tasks"][batch_no], url_template.format(project_id), header_link
        )
    ]
    assert_rows_equal(feeds.rest_dependent_load(spark, folder), expected)


def test_tracks_watermark_per_feed(spark, folder, recordings):
    expected = []
    for batch_no, responses in sorted(recordings["postings"].items()):
        for feed in {url.partition("&since=")[0] for url in responses}:
            loaded_keys = {(row[2], row[3]) for row in expected if row[0] == feed}
            watermark = max(
                (modified for _, modified in loaded_keys), default=1_704_067_200
            )
            for *_, item in collect_paginated_items(
                responses, f"{feed}&since={watermark}", header_link
            ):
                key = get_typed_value(item, "id", int), get_typed_value(
                    item, "modified", int
                )
                if None not in key and key[1] >= watermark and key not in loaded_keys:
                    expected.append(
                        (
                            feed,
                            watermark,
                            *key,
                            get_typed_value(item, "amount", int),
                            batch_no,
                        )
                    )
    assert_rows_equal(feeds.rest_cursor_param_load(spark, folder), expected)


def test_upserts_nested_patches(spark, folder):
    def apply_patch(target, patch):
        if not isinstance(patch, dict):
            return patch
        target = get_typed_value(target, "", dict) or {}
        return target | {
            key: apply_patch(target.get(key), value) for key, value in patch.items()
        }

    def concat_values(items, path: str = "") -> str:
        return "|".join(
            "?" if (text := get_typed_value(item, path, str)) is None else text
            for item in items or ()
        )

    vendors, expected = {}, []
    rows = pq.read_table(f"{folder}/api_patches.parquet").to_pylist()
    for row in sorted(rows, key=lambda row: (row["batch_no"], row["patch_id"])):
        if (
            key := get_typed_value(patch := try_parse_json(row["payload"]), "id", int)
        ) is not None:
            vendors[key] = apply_patch(
                vendors.get(key), patch | {"batch": row["batch_no"]}
            )
    for key, vendor in vendors.items():
        contacts = get_typed_value(vendor, "contacts", list) or []
        phones = [
            phone
            for contact in contacts
            for phone in get_typed_value(contact, "phones", list) or ()
        ]
        address = (
            get_typed_value(vendor, f"billing.address.{field}", str)
            for field in ("city", "country")
        )
        array_fields = (
            concat_values(get_typed_value(vendor, "billing.emails", list)),
            concat_values(contacts, "role"),
            concat_values(phones),
        )
        scalar_fields = (
            get_typed_value(vendor, "name", str),
            get_typed_value(vendor, "billing.terms_days", int),
            *address,
        )
        expected.append((key, *scalar_fields, *array_fields, vendor["batch"]))
    assert_rows_equal(merges.merge_nested_upsert(spark, folder), expected)


def test_url_resolution_matches_urljoin(frame):
    base = "http://a.example/b/c/d;p?q"
    references = "g ./g g/ /g //g ?y g?y #s g?y#s . ./ .. ../g ../.. ../../../g /./g g/../h https://x.test/y?z".split()
    df = frame(
        "base string, reference string",
        [(base, reference) for reference in [*references, None]],
    )
    resolved_df = df.selectExpr("reference", resolve_url_sql("base", "reference"))
    assert_rows_equal(
        resolved_df,
        [
            *((reference, urljoin(base, reference)) for reference in references),
            (None, None),
        ],
    )
