"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    labels = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in labels else [root_id]
        labels.setdefault(root_id, root_id)
        while frontier:
            current_fp = fingerprints[frontier.pop()]
            for other_id, other_fp in fingerprints.items():
                if (
                    other_id not in labels
                    and (current_fp ^ other_fp).bit_count() <= max_distance
                ):
                    labels[other_id] = root_id
                    frontier.append(other_id)
    return labels


def duplicate_positions(sequences: dict, window: int) -> dict[int, set[int]]:
    """Return each document's positions covered by a window that occurred earlier in the corpus.

    ``sequences`` maps document ids to tuples or byte strings.
    """
    seen, removed = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        removed[doc_id] = set()
        for start in range(len(sequence) - window + 1):
            if sequence[start : start + window] in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(sequence[start : start + window])
    return removed


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def without(sequence, positions: set[int]) -> list:
    return [item for pos, item in enumerate(sequence) if pos not in positions]
