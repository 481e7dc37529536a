"""Custom exceptions raised by Zellige jobs."""


class ZelligeError(Exception):
    """Base class for all errors raised by this library."""


class ConfigurationError(ZelligeError):
    """A required setting is missing or invalid."""


class MissingInputError(ZelligeError):
    """An input directory or table does not exist or cannot be read."""


class SchemaError(ZelligeError):
    """An input does not match the expected schema."""


class DataQualityError(ZelligeError):
    """Rows violate an enforced data quality rule."""


class StageError(ZelligeError):
    """One stage of a multi-stage job failed; the cause is chained."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
