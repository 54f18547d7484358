"""Executor-side HTTP client that sends individual authenticated requests, with retries."""

from __future__ import annotations

import json
from base64 import b64encode
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from time import sleep
from typing import Any, NamedTuple
from urllib.parse import parse_qs, urlencode, urljoin, urlsplit
from urllib.request import (
    HTTPHandler,
    HTTPSHandler,
    OpenerDirector,
    ProxyHandler,
    Request,
    UnknownHandler,
)

from headrace.errors import DefinitionError

# Supported auth types and their required settings.
AUTH_SETTINGS = {
    "bearer": ("token",),
    "api_key": ("name", "api_key"),
    "http_basic": ("username", "password"),
    "oauth2_client_credentials": ("access_token_url", "client_id", "client_secret"),
}

TIMEOUT_SECONDS = 30
_RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)
_REDIRECT_STATUSES = (301, 302, 303, 307, 308)


class Response(NamedTuple):
    """An HTTP response with lowercase header names. `status` is None if no response was received."""

    status: int | None
    headers: Mapping[str, str]
    text: str | None


type Transport = Callable[[str, Mapping[str, str], bytes | None], Response]


def http_transport(
    url: str, headers: Mapping[str, str], form: bytes | None
) -> Response:
    """Send a GET, or a POST if `form` is given. Supports only HTTP and HTTPS, and does not follow redirects."""
    opener = OpenerDirector()
    for handler in (ProxyHandler, HTTPHandler, HTTPSHandler, UnknownHandler):
        opener.add_handler(handler())
    try:
        with opener.open(
            Request(url, form, dict(headers)), timeout=TIMEOUT_SECONDS
        ) as response:
            response_headers = {
                name.lower(): ", ".join(response.headers.get_all(name))
                for name in response.headers
            }
            return Response(
                response.status,
                response_headers,
                response.read().decode(
                    response.headers.get_content_charset("utf-8-sig")
                ),
            )
    except (OSError, HTTPException, ValueError):
        return Response(None, {}, None)


@dataclass(frozen=True)
class Credentials:
    """An optional `auth` config with a `type`, plus custom headers that apply regardless of auth type."""

    auth: Mapping[str, Any] | None = field(default=None, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.auth:
            auth_type = (
                self.auth.get("type") if isinstance(self.auth, Mapping) else None
            )
            if auth_type not in AUTH_SETTINGS:
                raise DefinitionError(
                    f"auth needs a 'type' from {tuple(AUTH_SETTINGS)}"
                )
            if missing_settings := [
                name for name in AUTH_SETTINGS[auth_type] if name not in self.auth
            ]:
                raise DefinitionError(f"{auth_type} auth lacks {missing_settings[0]!r}")
            if self.auth.get("location", "header") not in (
                ("header", "query") if auth_type == "api_key" else ("header",)
            ):
                raise DefinitionError(
                    "an API key goes in a 'header' or the 'query', and any other login in a header"
                )

    @property
    def query(self) -> dict[str, str]:
        """The API key query parameter, if any. It is added at request time so that stored URLs never contain it."""
        is_in_query = self.auth and self.auth.get("location") == "query"
        return {self.auth["name"]: self.auth["api_key"]} if is_in_query else {}

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Credentials:
        """Build credentials from settings, where `api_key` is shorthand for a bearer token.

        An `auth` key always takes precedence, and an empty one disables authentication.
        """
        default_auth = (
            {"type": "bearer", "token": settings["api_key"]}
            if "api_key" in settings
            else None
        )
        return cls(settings.get("auth", default_auth), settings.get("headers") or {})


@dataclass(frozen=True)
class Client:
    """API client config. Requests are tried up to `max_attempts` times, with exponential backoff from `first_wait`."""

    credentials: Credentials = field(default_factory=Credentials)
    transport: Transport = http_transport
    max_attempts: int = 5
    first_wait: float = 1.0
    max_wait: float = 300.0


class Connection:
    """A per-task client session that caches the access token and refreshes it when the API rejects it."""

    def __init__(self, client: Client, base_url: str) -> None:
        self._client = client
        self._auth = client.credentials.auth or {}
        self._home = urlsplit(base_url)[:2]
        self._access_token: str | None = None

    def get(self, url: str) -> tuple[Response, int]:
        """Send a GET with retries and return the final response and the number of attempts."""
        for attempt in range(1, self._client.max_attempts + 1):
            had_token = self._access_token is not None
            response = self._client.transport(
                self._signed(url), self.headers_for(url), None
            )
            if attempt == self._client.max_attempts:
                break
            if response.status in _REDIRECT_STATUSES and "location" in response.headers:
                url = urljoin(url, response.headers["location"])
            elif response.status == 401 and had_token:
                self._access_token = None
            elif response.status in _RETRYABLE_STATUSES:
                retry_after = response.headers.get("retry-after", "")
                delay = (
                    int(retry_after)
                    if retry_after.isdecimal()
                    else self._client.first_wait * 2 ** (attempt - 1)
                )
                sleep(min(delay, self._client.max_wait))
            else:
                break
        return response, attempt

    def _signed(self, url: str) -> str:
        parts = urlsplit(url)
        query_params = parse_qs(parts.query)
        missing_params = {
            name: key
            for name, key in self._client.credentials.query.items()
            if name not in query_params
        }
        if not missing_params or parts[:2] != self._home:
            return url
        return parts._replace(
            query="&".join(filter(None, [urlencode(missing_params), parts.query]))
        ).geturl()

    def headers_for(self, url: str) -> dict[str, str]:
        """Build request headers. Links and redirects can point anywhere, so only the API's origin gets credentials."""
        headers = {"Accept": "application/json"}
        if urlsplit(url)[:2] == self._home:
            headers |= {
                name: str(value)
                for name, value in self._client.credentials.headers.items()
            }
            if self._auth and not self._client.credentials.query:
                name = (
                    self._auth["name"]
                    if self._auth["type"] == "api_key"
                    else "Authorization"
                )
                headers[name] = self._authorization()
        return headers

    def _authorization(self) -> str:
        if self._auth["type"] == "api_key":
            return self._auth["api_key"]
        if self._auth["type"] == "bearer":
            return f"Bearer {self._auth['token']}"
        if self._auth["type"] == "http_basic":
            return (
                "Basic "
                + b64encode(
                    f"{self._auth['username']}:{self._auth['password']}".encode()
                ).decode()
            )
        self._access_token = self._access_token or self._new_access_token()
        return f"Bearer {self._access_token}"

    def _new_access_token(self) -> str:
        client_credentials = {
            name: self._auth[name] for name in ("client_id", "client_secret")
        }
        extra_data = self._auth.get("access_token_request_data") or {}
        form = urlencode(
            {"grant_type": "client_credentials", **client_credentials, **extra_data}
        ).encode()
        headers = {
            "Accept": "application/json",
            "Content-Type": "application/x-www-form-urlencoded",
        }
        response = self._client.transport(self._auth["access_token_url"], headers, form)
        if response.status != 200:
            raise PermissionError(
                f"the token endpoint answered with status {response.status}"
            )
        return json.loads(response.text)["access_token"]
