"""Fake web source for the downloader that replays logged responses without network access."""

from collections import Counter
from urllib.parse import parse_qs

from wardlens.sources.web import WebSource


def make_replay_source(responses, connections):
    """Build a source that replays logged attempt n on a page's n-th request, or times out if absent."""
    responses_by_attempt = {
        (row["pull_id"], row["page_offset"], row["attempt"]): (
            row["http_status"],
            row["body"],
        )
        for row in sorted(responses, key=lambda row: -row["response_id"])
    }
    request_counts = Counter()

    def replay_response(url, _timeout):
        request_counts[url] += 1
        pull_id, query = url.split("?")
        page_key = int(pull_id), int(parse_qs(query)["offset"][0])
        return responses_by_attempt.get((*page_key, request_counts[url]), (None, None))

    return WebSource(
        "{pull_id}", connections, transport=replay_response, sleep=lambda _seconds: None
    )
