"""Exception types and helpers for redacting credentials from error messages."""

import re
from collections.abc import Iterable

MAX_MESSAGE_LENGTH = 600
REDACTED = "***"

_SECRET_SETTING_PATTERN = re.compile(
    r"(?i)((?:password|pwd|secret|token)\w*\s*=\s*)(\{(?:[^}]|\}\})*\}|[^;&\s]+)"
)
_URL_CREDENTIALS_PATTERN = re.compile(r"(?<=://)[^/@\s]+:[^@\s]+(?=@)")
_JAVA_CAUSE_PATTERN = re.compile(r"^(?:Caused by)?: (.+)$", re.MULTILINE)


class InvalidSpec(ValueError):
    """The load specification is invalid."""


class UnknownIdentifier(LookupError):
    """The table or column does not exist in the source."""


class UnknownVersion(LookupError):
    """The table version does not exist, or its files have been deleted."""


class SourceUnreachable(ConnectionError):
    """The source could not be reached."""


class TargetExists(RuntimeError):
    """The save mode does not allow writing to an existing table."""


class SchemaMismatch(ValueError):
    """Rows cannot be written with the target schema without data loss."""


class LoadFailed(RuntimeError):
    """At least one load failed and the caller opted to raise on failure."""


class WriteVerificationFailed(RuntimeError):
    """The written files do not match the input rows."""


class DeadlineExceeded(TimeoutError):
    """An operation timed out and was cancelled. Reads may continue if ``has_stopped`` is False."""

    def __init__(self, seconds: float, has_stopped: bool = True):
        suffix = "" if has_stopped else ", but its reads did not stop"
        super().__init__(f"cancelled after {seconds:g} seconds{suffix}")
        self.has_stopped = has_stopped


def redact(text: str, secrets: Iterable[str] = ()) -> str:
    """Mask the given secrets and anything that looks like a credential in a connection URL."""
    for secret in sorted(filter(None, secrets), key=len, reverse=True):
        # Match short secrets, such as the user "sa", as whole words to avoid masking ordinary text.
        pattern = (
            re.escape(secret)
            if len(secret) > 4
            else rf"(?<!\w){re.escape(secret)}(?!\w)"
        )
        text = re.sub(pattern, REDACTED, text)
    return _URL_CREDENTIALS_PATTERN.sub(
        REDACTED, _SECRET_SETTING_PATTERN.sub(rf"\1{REDACTED}", text)
    )


def describe_error(error: BaseException, secrets: Iterable[str] = ()) -> str:
    """Return a one-line summary of the root cause, without stack frames or credentials."""
    text = redact(str(error), secrets).strip()
    causes = _JAVA_CAUSE_PATTERN.findall(text)
    first_line = text.partition("\n")[0]
    message = causes[-1] if causes else f"{type(error).__name__}: {first_line}"
    return message[:MAX_MESSAGE_LENGTH]
