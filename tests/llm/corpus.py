"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba de fi go hu ja ke mo nu pa re so tu va we zo".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "fields digest row head shard slot path file bucket label score toxicity secrets leaks row_key"
    " leads rank lot n_tokens n_words content metadata set_id text_hash size _metadata"
).split()


def random_words(seed, count):
    """Generate synthetic words. Short words recur more often than long ones."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for replacement in random_words(f"edit {seed}", num_edits):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "One  two"),
    (6, "one two"),
    (7, random_text(7, 80)),
    (7, random_text(7, 80)),
    (7, random_text(8, 60)),
    (None, random_text(9, 70)),
    (None, None),
    (
        -(2**63),
        "Größe 😀 ï\u00a0x \u2003 y\x00z\x1c 日本語 <|endoftext|>  it's\n\n end ",
    ),
    (2**63 - 1, random_text(10, 150_000)),
]


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` rows, with null metadata in every third row."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (
                doc_id,
                text,
                *(("en", "web", len(text or "")) if row_number % 3 else [None] * 3),
            )
            for row_number, (doc_id, text) in enumerate(rows, start=1)
        ],
    )


def with_conflicting_columns(docs_df):
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def shingles(parts, width):
    starts = range(max(len(parts) - width + 1, 1) if parts else 0)
    return {tuple(parts[start : start + width]) for start in starts}
