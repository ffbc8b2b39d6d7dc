"""Builds small synthetic corpora for tests."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import build_arrow_table, table

# The trailing columns deliberately collide with column names the operators use internally.
DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string, "
    "digest int, row string, document string, spans int, ids int, kept string, `a.b` int"
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int, toxic int, text string, positive int",
    "benchmark": "item_id long, text string, block string",
}
QUESTION = "which of the seven rivers that cross the old town is the longest one today"


def generate_text(
    seed: int, num_words: int, syllables: str = "the an er in on st re ly ou nd"
) -> str:
    """Generate `num_words` random words from the given syllables."""
    random = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(random.choices(syllable_pool, k=random.randint(1, 3)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    """Replace `num_changes` randomly chosen words with new tokens."""
    words = text.split()
    for index in Random(seed).sample(range(len(words)), num_changes):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in SCHEMAS.items():
        num_columns = schema.count(",") + 1
        padded_rows = [
            (*record, *[None] * (num_columns - len(record)))
            for record in tables.get(name, [])
        ]
        pq.write_table(
            build_arrow_table(schema, padded_rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_document_texts(corpus_dir: str) -> list[tuple[int | None, str]]:
    """Return the ID and text of every document, replacing null text with an empty string."""
    arrow_table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    return [(row["doc_id"], row["text"] or "") for row in arrow_table.to_pylist()]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, unusual whitespace and extreme text lengths."""
    base_text = generate_text(0, 120)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 + 34 = 46",
        "one",
        "One",
        "two words only \x00 \x1f",
        "ÉÉ éé 😀 İ ß 日本語 é",
        "same line\nsame line\n\n \n \nsame line \n#1 * <b>|&%$",
        "ha " * 300,
        base_text,
        base_text.upper().replace(" ", "\n\t"),
        mutate_text(base_text, 1, 1),
        mutate_text(base_text, 2, 30),
        f"😀 Ünd so: {QUESTION.title()}? Né. Forty-two!",
        f"{generate_text(3, 60)} mail zoë.a@example.org or +1 (555) 010-9999, token = 'Abc123xyz'",
        generate_text(4, 30_000)
        + f" {QUESTION} you idiot 10.0.0.1 "
        + "0123456789abcdef" * 2,
        "a" * 200_000,
        "a" * 199_999 + "b",
        "<|endoftext|> it's \x01 a\x01b",
    ]
    rows = [
        (
            doc_id,
            text,
            "en" if doc_id % 4 else None,
            None,
            len(text or ""),
            "x",
            1,
            "y",
            "z",
            2,
            3,
        )
        for doc_id, text in enumerate(texts)
    ]
    extra_rows = [
        (None, base_text, "en"),
        (None, generate_text(5, 70)),
        (None, None),
        (-7, generate_text(6, 80), "de"),
    ]
    extra_rows += [(4, generate_text(7, 90), "en"), (2**62, generate_text(6, 80), "de")]
    labels = [(10, 1, 0), (10, 1, 0), (9, 0, 1), (9, 1, 0), (0, 0, 0), (12, None, None)]
    benchmark_items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, "forty two"),
        (None, "né"),
        (3, None),
        (4, "?!"),
    ]
    return {
        "documents": rows + rows[9:16] + extra_rows,
        "labels": [*labels, (None, 1, 1), (13, 1, 0), (999, 1, 1)],
        "benchmark": benchmark_items + benchmark_items[:1],
    }
