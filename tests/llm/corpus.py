"""Helpers for building small test corpora. All text is synthetic."""

import random

from statharbor.llm.tables import SCHEMAS

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id key KEY_ cut lines kept document overlap entry own_slot bits score n_words Shard host vector node"
).split()


def generate_text(
    seed,
    num_words,
    syllables=("th", "er", "an", "ing", "ou", "st", "ly", "re", "ble", "nd"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    """Build a `documents` DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` rows."""
    full_rows = [
        (
            row[0],
            row[1],
            row[2] if len(row) > 2 else "en",
            "web",
            row[1] and len(row[1]) or 0,
        )
        for row in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMAS["documents"]).coalesce(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS))


def get_document_texts(dataset):
    return [(row.doc_id, row.text) for row in dataset.rows("documents")]
