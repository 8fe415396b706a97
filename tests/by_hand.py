"""Row-by-row reference implementations in plain Python and NumPy for verifying the Spark jobs."""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np

CATEGORIES = ("hospital_ownership", "hospital_type", "emergency_services")
NUMBERS = ("hospital_overall_rating", "total_discharges", "conditions_reported")


def parse_raw_value(text, sql_type):
    """Parse raw text as ``sql_type``. Return None if missing and raise ValueError if invalid."""
    text = (text or "").strip(" ")
    if text in ("", "N/A", "Not Available", "Suppressed"):
        return None
    if sql_type == "boolean" and text.isascii() and text.lower() in ("yes", "no"):
        return text.lower() == "yes"
    if sql_type == "date" and re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return date(int(text[6:]), int(text[:2]), int(text[3:5]))
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        number = Decimal(text)
        if sql_type == "decimal(6,4)":
            with localcontext(prec=len(text) + 4):
                rounded = number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if abs(rounded) < 100:
                return rounded
        bound = {"smallint": 2**15, "int": 2**31, "bigint": 2**63}.get(sql_type, 0)
        if number == int(number) and -bound <= number < bound:
            return int(number)
    raise ValueError(text)


def _first_successful_response(responses, offset, max_attempts):
    """Return the parsed JSON of a page's first successful attempt, or raise LookupError."""
    for row in sorted(responses, key=lambda row: (row["attempt"], row["response_id"])):
        is_requested = (
            row["page_offset"] == offset and 1 <= row["attempt"] <= max_attempts
        )
        if is_requested and row["http_status"] is not None and row["http_status"] < 400:
            try:
                return json.loads(row["body"] or "")
            except ValueError:
                continue
    raise LookupError(offset)


def read_pull(pull, responses, page_size=500, max_attempts=4):
    """Paginate through a pull and return its records, or None if it is skipped or fails."""
    if pull["dataset_id"].startswith("REPLACE_WITH"):
        return None
    pull_responses = [row for row in responses if row["pull_id"] == pull["pull_id"]]
    records, offset = [], 0
    while True:
        try:
            page = _first_successful_response(pull_responses, offset, max_attempts)
            if isinstance(page, dict):
                page = page["results"] if page and page["results"] is not None else []
        except LookupError:
            return None
        if not isinstance(page, list) or not all(
            isinstance(item, dict) for item in page
        ):
            return None
        records += page
        offset += page_size
        if len(page) < page_size:
            return records


def is_complete(row):
    return all(
        row[column] is not None for column in (*CATEGORIES, *NUMBERS, "risk_tier")
    )


def _one_hot_features(row):
    bool_strings = {True: "true", False: "false"}
    return {
        f"{c}={bool_strings.get(row[c], row[c])}"
        for c in CATEGORIES
        if row[c] is not None
    }


class ReferenceClassifier:
    """Multinomial logistic regression fitted to its exact optimum with Newton's method."""

    def __init__(self, rows, c=1.0, numbers=NUMBERS):
        self.numbers = numbers
        self.tiers = sorted({row["risk_tier"] for row in rows})
        self.indicators = sorted(set().union(*map(_one_hot_features, rows)))
        self.terms = ["intercept", *numbers, *self.indicators]
        x = np.array([self._vector(row) for row in rows])
        y = np.array(
            [[row["risk_tier"] == tier for tier in self.tiers] for row in rows], float
        )
        weighted_x = (
            c * x * (y @ (len(rows) / len(self.tiers) / y.sum(axis=0)))[:, None]
        )
        penalty_mask = np.arange(len(self.terms)) > 0
        self.coefficients = np.zeros((len(self.terms), len(self.tiers)))
        for _ in range(25):
            p = self._softmax(x)
            gradient = (
                weighted_x.T @ (p - y) + penalty_mask[:, None] * self.coefficients
            )
            cov = p[:, :, None] * (np.eye(len(self.tiers)) - p[:, None, :])
            hessian = np.einsum(
                "ni,nj,nab->iajb", weighted_x, x, cov, optimize=("greedy", 10**8)
            )
            ridge = np.diag(penalty_mask.repeat(len(self.tiers)) + 1e-8)
            step = np.linalg.solve(
                hessian.reshape(ridge.shape) + ridge, gradient.ravel()
            )
            self.coefficients -= step.reshape(gradient.shape)
        self.coefficients[0] -= self.coefficients[0].mean()

    def probabilities(self, row):
        """Return the probability of each tier for a row, or None if a numeric feature is null."""
        if any(row[column] is None for column in self.numbers):
            return None
        return dict(
            zip(
                self.tiers, self._softmax(np.array([self._vector(row)]))[0], strict=True
            )
        )

    def predict(self, row):
        probs = self.probabilities(row)
        return probs and max(probs, key=probs.get)

    def p_high(self, row):
        probs = self.probabilities(row)
        return probs and probs.get("High", 0.0)

    def _vector(self, row):
        active = _one_hot_features(row)
        return [
            1.0,
            *(row[c] for c in self.numbers),
            *(name in active for name in self.indicators),
        ]

    def _softmax(self, x):
        logits = x @ self.coefficients
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
