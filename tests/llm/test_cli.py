"""End-to-end tests for every CLI command, with and without an injected failure on each input task's first attempt."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from statharbor.llm.cli import build_parser, main
from tests.llm.corpus import generate_text

NOTICE = generate_text("notice", 15)
QUESTION = generate_text("question", 12)
TEXTS = [
    f"{generate_text(0, 30)}\n{NOTICE}",
    f"{NOTICE}\n{generate_text(1, 30)}",
    f"{QUESTION} {generate_text(2, 30)}",
    "12 34",
]
TEXTS.append(TEXTS[0])
DEDUPLICATED_TEXTS = [TEXTS[0], generate_text(1, 30), *TEXTS[2:4], ""]
IDS = range(len(TEXTS))
TABLES = {
    "documents": {"doc_id": IDS, "text": TEXTS, "lang": ["en"] * len(IDS)},
    "embeddings": {
        "vec_id": IDS,
        "embedding": list(np.eye(4, dtype=np.float32)[[0, 1, 2, 3, 0]]),
    },
    "pages": {
        "page_id": [0, 1],
        "url": ["https://news.example/0", "https://news.example/1"],
        "html": [
            f"<nav>Home</nav><article><p>{generate_text(n, 30)}</p></article>"
            for n in range(2)
        ],
    },
    "benchmark": {"item_id": [1], "text": [QUESTION]},
}


@pytest.fixture
def folder(tmp_path):
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    return tmp_path


def inject_failure_once(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a breakdown made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def read_output_rows(path):
    return sorted(pq.read_table(path).to_pylist(), key=repr)


@pytest.mark.parametrize(
    "command, table, column, expected",
    [
        ("extract-text", "pages", "text", [generate_text(0, 30), generate_text(1, 30)]),
        ("filter-languages --keep en", "documents", "doc_id", [0, 1, 2, 4]),
        ("score", "documents", "n_known", [len(text.split()) + 1 for text in TEXTS]),
        ("dedup-lines", "documents", "text", DEDUPLICATED_TEXTS),
        ("dedup-passages", "documents", "kept_text", DEDUPLICATED_TEXTS),
        ("dedup-documents", "documents", "doc_id", [0, 1, 2, 3]),
        ("dedup-embeddings", "embeddings", "component_id", [0, 1, 2, 3, 0]),
        (
            "decontaminate --benchmark {folder}/benchmark",
            "documents",
            "doc_id",
            [0, 1, 3, 4],
        ),
        (
            "pack --tokenizer {vocabularies}/word_bpe_49k.json --end-id 1",
            "documents",
            "sequence_id",
            [0],
        ),
        ("shard --shards 5 --slot-map {folder}/slots", "documents", "shard", IDS),
    ],
)
def test_command_output_is_unchanged_by_task_retries(
    spark, folder, command, table, column, expected
):
    arguments = [
        part.format(folder=folder, vocabularies=os.environ["TOKENIZER_DIR"])
        for part in command.split()
    ]
    arguments += ["--input", str(folder / table), "--output"]
    main([*arguments, str(folder / "calm")], spark)
    assert sorted(row[column] for row in read_output_rows(folder / "calm")) == sorted(
        expected
    )

    options = build_parser().parse_args([*arguments, str(folder / "shaken")])
    options.job(inject_failure_once(spark.read.parquet(options.input)), options)
    assert read_output_rows(folder / "shaken") == read_output_rows(folder / "calm")


def test_rejects_missing_input_and_existing_output(spark, folder):
    score_args = ["score", "--input", str(folder / "documents")]
    with pytest.raises(FileNotFoundError, match="training"):
        main(
            [
                *score_args,
                "--training",
                str(folder / "absent"),
                "--output",
                str(folder / "new"),
            ],
            spark,
        )
    with pytest.raises(FileExistsError):
        main([*score_args, "--output", str(folder / "pages")], spark)
