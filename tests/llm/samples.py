"""Small synthetic corpora for the tests, including deliberate edge cases."""

import os
import random
from pathlib import Path

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "It's 12,345.6  kW, isn't it?  \n\n  I'll see.They've gone,we're here",
    "naïve café ß İSTANBUL ΟΔΟΣ e\u0301 \u0301x 漢字かな 🙂🙂 مرحبا",
    "wide\u00a0 spaces\u2003 and\u3000\nmore\u0085 \u2028 x\u001c y\u000b z",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>. <|ENDOFTEXT|>",
    "nul\x00byte \ufeff \ufffd",
    "a" * 3000,
    "ab" * 700 + " " * 300 + "." * 200,
]


def vocabulary(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences and lines of synthetic words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "ci",
        "dé",
        "en",
        "for",
        "ga",
        "hu",
        "ing",
        "jo",
        "ka",
        "lü",
        "mo",
        "ne",
        "ost",
        "ri",
    ]
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(n_words)
    )
    return "".join(words)


def make_sample_texts() -> list[str | None]:
    """Return the edge cases, ordinary texts, a duplicate, and one text longer than a batch slice."""
    return [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40 * seed) for seed in range(1, 12)),
        generate_text(1, 40),
        generate_text(99, 4000) * 90,
    ]


def make_documents_df(spark, texts, ids=None):
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts, strict=True)), DOCUMENT_SCHEMA
    )


def collect_column(df, name: str) -> list:
    """Collect a column's values, ordered by doc_id."""
    return [row[name] for row in df.orderBy("doc_id").collect()]
