"""Factories for synthetic input rows, with defaults so tests only specify the relevant fields."""

import json
from datetime import datetime, timedelta
from itertools import count

JANUARY, APRIL, JULY = (datetime(2026, month, 1) for month in (1, 4, 7))

_ids = count(1)


def _ingest_metadata(snapshot_at):
    received_at = snapshot_at + timedelta(hours=1)
    return {
        "record_id": next(_ids),
        "snapshot_at": snapshot_at,
        "received_at": received_at,
    }


def make_hospital(facility_id, **overrides):
    return {
        "facility_id": facility_id,
        "facility_name": f"Hospital {facility_id.strip()}",
    } | overrides


def make_raw_hospital(facility_id, snapshot_at=JANUARY, **overrides):
    return _ingest_metadata(snapshot_at) | make_hospital(facility_id, **overrides)


def make_raw_readmission(facility_id, measure, ratio, snapshot_at=JANUARY, **overrides):
    key = {
        "facility_id": facility_id,
        "measure_name": measure,
        "start_date": "07/01/2021",
    }
    return (
        _ingest_metadata(snapshot_at)
        | key
        | {"excess_readmission_ratio": ratio}
        | overrides
    )


def make_pull(pull_id, **overrides):
    identifiers = {
        "pull_id": pull_id,
        "dataset_name": "hospitals",
        "dataset_id": f"set-{pull_id}",
    }
    return (
        identifiers | {"started_at": JANUARY + timedelta(minutes=pull_id)} | overrides
    )


def make_response(pull_id, offset, body, **overrides):
    """Build an HTTP response row, serializing the body to JSON unless it is a string or None."""
    return {
        "response_id": next(_ids),
        "pull_id": pull_id,
        "page_offset": offset,
        "attempt": 1,
        "fetched_at": JANUARY,
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    } | overrides
