"""Parse declarative load definitions and validate them before any data is read."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NoReturn
from urllib.parse import unquote

from headrace.errors import DefinitionError
from headrace.plans.resource import DISPOSITIONS

type Settings = Mapping[str, Any]

_PUBLIC_CREDENTIAL_KEYS = ("type", "region", "name", "location")
_PASSWORD_IN_URL = re.compile(r"://[^:/@]*:(.*)@|password=([^&;]*)", re.IGNORECASE)


@dataclass(frozen=True)
class RequiredKeys:
    """The keys required in a definition's `config`, its `credentials` and each `entry` of the list named `entries`."""

    config: tuple[str, ...] = ()
    credentials: tuple[str, ...] = ()
    entries: str | None = None
    entry: tuple[str, ...] = ()


# Required keys by source type. An entry's `incremental` section, if present, also requires `cursor_path`.
SOURCE_TYPES = {
    "sql_database": RequiredKeys(
        credentials=("connection_string",), entries="tables_config", entry=("name",)
    ),
    "rest_api": RequiredKeys(
        config=("base_url",), entries="resources", entry=("name", "endpoint")
    ),
    "filesystem": RequiredKeys(
        config=("bucket_url",), credentials=("access_key_id", "secret_access_key")
    ),
}


@dataclass(frozen=True)
class Definition:
    """Configuration for loading one source into one dataset. Its state is keyed by dataset and `name`."""

    name: str
    dataset_name: str
    source_type: str
    config: Settings = field(default_factory=dict)
    credentials: Settings = field(default_factory=dict, repr=False)
    disposition: str = "append"
    merge_strategy: str = ""

    @classmethod
    def from_spec(cls, spec: Settings) -> Definition:
        """Parse a definition file, or a definitions table row whose config and credentials are JSON strings."""
        disposition = spec.get("write_disposition")
        return cls(
            name=spec.get("name"),
            dataset_name=spec.get("dataset_name"),
            source_type=spec.get("source_type"),
            config=_parse_settings(spec.get("source_config")),
            credentials=_parse_settings(spec.get("source_credentials")),
            disposition="append" if disposition is None else disposition,
            merge_strategy=spec.get("merge_strategy") or "",
        )

    def __post_init__(self) -> None:
        if not (isinstance(self.name, str) and isinstance(self.dataset_name, str)):
            self._reject("a definition needs a 'name' and a 'dataset_name'")
        if not (
            isinstance(self.config, Mapping) and isinstance(self.credentials, Mapping)
        ):
            self._reject(
                "'source_config' and 'source_credentials' must be JSON objects"
            )
        if self.source_type not in SOURCE_TYPES:
            self._reject(
                f"unknown 'source_type' {self.source_type!r}; choose from {tuple(SOURCE_TYPES)}"
            )
        required = SOURCE_TYPES[self.source_type]
        self._require("source_config", self.config, *required.config)
        self._require("source_credentials", self.credentials, *required.credentials)
        for index, entry in enumerate(self.entries(required.entries)):
            self._require(f"{required.entries}[{index}]", entry, *required.entry)
            if "incremental" in entry:
                self._require(
                    f"{required.entries}[{index}].incremental",
                    entry["incremental"],
                    "cursor_path",
                )
        if self.disposition not in DISPOSITIONS:
            self._reject(
                f"unknown 'write_disposition' {self.disposition!r}; choose from {DISPOSITIONS}"
            )

    def entries(self, name: str | None) -> list:
        """Return the list under `name` in `config`, or an empty list if the value is missing or not a list."""
        entries = self.config.get(name)
        return entries if isinstance(entries, list) else []

    def secrets(self) -> list[str]:
        """Return the secret credential values and any passwords embedded in them, for redacting messages."""
        secret_values = list(_iter_secret_values(self.credentials))
        passwords = [
            "".join(groups)
            for value in secret_values
            for groups in _PASSWORD_IN_URL.findall(value)
        ]
        return [*secret_values, *passwords, *map(unquote, passwords)]

    def _require(self, section: str, settings: Any, *keys: str) -> None:
        for key in keys:
            if not isinstance(settings, Mapping) or key not in settings:
                self._reject(f"{section} lacks {key!r}")

    def _reject(self, reason: str) -> NoReturn:
        raise DefinitionError(f"load {self.name!r}: {reason}")


def _parse_settings(settings: Settings | str | None) -> Any:
    """Parse JSON settings, returning None if malformed. The parse error is suppressed because it may leak secrets."""
    if not isinstance(settings, str | None):
        return settings
    try:
        return json.loads(settings or "{}")
    except ValueError:
        return None


def _iter_secret_values(value: Any) -> Iterator[str]:
    if isinstance(value, Mapping):
        for key, nested_value in value.items():
            if key not in _PUBLIC_CREDENTIAL_KEYS:
                yield from _iter_secret_values(nested_value)
    elif value is not None:
        yield str(value)
