"""Date helpers for job parameters. Days are YYYY-MM-DD strings in UTC."""

from datetime import UTC, date, datetime, timedelta


def checked_day(text: str) -> str:
    """Validate `text` as a YYYY-MM-DD date and return it, safe to use in paths and SQL."""
    try:
        if date.fromisoformat(text).isoformat() == text:
            return text
    except ValueError:
        pass
    raise ValueError(f"expected a date as YYYY-MM-DD, got {text!r}")


def yesterday() -> str:
    """Return the last complete UTC day."""
    return (datetime.now(UTC).date() - timedelta(days=1)).isoformat()


def day_after(day: str) -> str:
    """Return the next calendar day."""
    return (date.fromisoformat(checked_day(day)) + timedelta(days=1)).isoformat()
