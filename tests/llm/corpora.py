"""Generators for small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql.functions import lit

from tillhouse.operators.frames import create_literal_df

SYLLABLES = ["ka", "lo", "mi", "tur", "en", "sé", "ß", "Bra", "qu", "zzo", "日", "ix"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "A b",
    "\t x\x0by\x0cz\r",
    "\x00",
    "🙂" * 40,
    "é" * 90,
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = [
    "block",
    "cell",
    "digest",
    "identity",
    "kept",
    "line",
    "row",
    "rows",
    "site",
    "text_hash",
    "_0",
    "_salt",
    "a.b",
]


def generate_vocabulary(rng: random.Random, size: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 6))) for _ in range(size)]


def generate_text(rng: random.Random, vocabulary: list[str], num_words: int) -> str:
    """Generate text with skewed word frequencies: a few words are common and most are rare."""
    return " ".join(
        vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(num_words)
    )


def apply_random_edits(
    rng: random.Random, vocabulary: list[str], text: str, num_edits: int
) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return " ".join(words)


def generate_near_duplicates(
    seed: int, num_originals: int, num_duplicates: int, lengths: list[int]
) -> list[str]:
    """Generate shuffled texts with near-duplicate chains above and below typical thresholds."""
    rng = random.Random(seed)
    vocabulary = generate_vocabulary(rng, 1500)
    texts = [
        generate_text(rng, vocabulary, rng.choice(lengths))
        for _ in range(num_originals)
    ]
    for _ in range(num_duplicates):
        source = rng.choice(texts)
        texts.append(
            apply_random_edits(
                rng, vocabulary, source, rng.randint(0, 1 + source.count(" ") // 12)
            )
        )
    rng.shuffle(texts)
    return texts


def documents(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *extra_names: str):
    return df.select(
        "*",
        *(lit("own").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, *extra_names])
    )
