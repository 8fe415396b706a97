"""Small test corpora. All texts are synthetic, and some are intentionally garbled."""

import random

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  leading and trailing  \n",
    "no\u00a0break \u00a0 and\u2003em \x1c\x85 spaces\u3000 \n\nhere",
    "ÉCOLE e\u0301cole İstanbul ΟΔΟΣ straße 漢字かな 🙂🙂 \x00 \u0301 end",
    "it's they'RE 1234 3.14 ... a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "a b c a b c a b c #*$%&|<> a b",
    "x" * 700,
    "ha " * 300,
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "rest row kept ids score n_words fingerprint position start length count cell host a.b `q`"
).split()


def random_prose(rng: random.Random, n_words: int) -> str:
    syllables = ["an", "ber", "ti", "on", "lé", "st", "ou", "ka", "ing", "ür"]
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(words)


def random_overlapping_texts(
    seed: int, count: int, alphabet: list[str], sep: str
) -> list[str]:
    """Generate texts with shared substrings over a small alphabet, to produce many near matches."""
    rng, sequences = random.Random(seed), [[]]
    for _ in range(count):
        sequence = []
        for _ in range(rng.randint(1, 5)):
            source_sequence = rng.choice([*sequences, sequence])
            start = rng.randint(0, len(source_sequence))
            sequence += source_sequence[start : start + rng.randint(5, 45)]
            sequence += rng.choices(alphabet, k=rng.randint(0, 25))
        sequences.append(sequence)
    return [sep.join(sequence) for sequence in sequences]


def numbered(texts, seed: int = 0) -> dict:
    """Key texts by sparse random ids, which may be negative and are unrelated to input order."""
    return dict(
        zip(random.Random(seed).sample(range(-(10**12), 10**12), len(texts)), texts)
    )


def documents(spark, texts: dict | list, num_partitions: int = 3):
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
