"""Configuration and data errors raised during a load."""


class LoadError(Exception):
    """A non-retryable failure that would recur with the same configuration and data."""


class DefinitionError(LoadError, ValueError):
    """A setting is missing, unknown or conflicts with another."""


class SchemaConflict(LoadError):
    """A batch's schema is incompatible with the target table."""


class NullCursor(LoadError):
    """A strict load encountered rows with a null cursor value."""


class BrokenCollection(Exception):
    """A required API collection could not be fetched completely. Retryable."""


class SourceChanged(Exception):
    """A source returned different rows when re-read within the same run. Retryable."""
