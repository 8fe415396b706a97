"""Fetch pages from an HTTP API with retries and rate limiting. This code runs on executors."""

import json
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException

# Takes a URL and a timeout; returns (status, body), or (None, None) if there was no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except (OSError, HTTPException) as error:
        logging.getLogger(__name__).warning("The source gave no answer: %r", error)
        return None, None


def _record_count(status: int | None, body: str | None) -> int | None:
    """Return a response's record count, or None if the request failed and should be retried."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    if status is None or status >= HTTPStatus.BAD_REQUEST or body is None:
        return None
    try:
        page = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    match page:
        case list(records) | {"results": list(records)}:
            return len(records)
    return 0


@dataclass(frozen=True)
class WebSource:
    """An HTTP source that paginates a dataset's records with ``limit`` and ``offset``.

    :param url: dataset URL template, with ``{dataset_id}`` or ``{pull_id}`` placeholders.
    :param connections: maximum number of tasks that may query the source concurrently.
    :param pause_seconds: minimum average interval between pages across all connections. Each
        connection sleeps for ``pause_seconds * connections`` after every page.
    """

    url: str
    connections: int = 1
    pause_seconds: float = 0.5
    timeout_seconds: float = 30
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep

    def read_pages(
        self, pull_id: int, dataset_id: str, offsets: range, retry_delays: list[float]
    ) -> Iterator[dict]:
        """Fetch the pages at ``offsets``, yielding a log record for every attempt.

        A failed request is retried after each delay in ``retry_delays``. Pagination stops at the
        first page that is short or exhausts its retries. ``is_full`` marks the attempts that
        returned a full page.
        """
        base_url = self.url.format(
            pull_id=pull_id, dataset_id=urllib.parse.quote(dataset_id, "")
        )
        base_url += "&" if "?" in base_url else "?"
        for offset in offsets:
            url = f"{base_url}limit={offsets.step}&offset={offset}"
            for attempt, delay in enumerate([*retry_delays, None], start=1):
                status, body = self.transport(url, self.timeout_seconds)
                record_count = _record_count(status, body)
                is_full = (record_count or 0) >= offsets.step
                yield {
                    "pull_id": pull_id,
                    "page_offset": offset,
                    "attempt": attempt,
                    "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                    "http_status": status,
                    "body": body,
                    "is_full": is_full,
                }
                if record_count is not None or delay is None:
                    break
                self.sleep(delay)
            self.sleep(self.pause_seconds * self.connections)
            if not is_full:
                return
