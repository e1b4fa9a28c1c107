"""Run a single corpus operator on a Parquet table and write the full result to a new location."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from statharbor.llm.decontamination import NGRAM_WORDS, Decontaminator
from statharbor.llm.embedding_dedup import group_similar_embeddings
from statharbor.llm.html_extraction import extract_main_text
from statharbor.llm.language_id import filter_by_language, train_language_classifier
from statharbor.llm.line_dedup import dedup_lines
from statharbor.llm.lm_scoring import score_documents, train_language_model
from statharbor.llm.packing import assemble_sequences, pack_pieces
from statharbor.llm.sharding import assign_shards, write_shards
from statharbor.llm.simhash import drop_near_duplicates
from statharbor.llm.substring_dedup import remove_repeated_passages
from statharbor.llm.tokenizing import tokenize_pieces
from statharbor.session import build_session
from statharbor.sources.locations import Location, require_inputs
from statharbor.sources.workspace import materialize, temporary_scratch


def _load_training_docs(docs: DataFrame, options: Namespace) -> DataFrame:
    return (
        docs.sparkSession.read.parquet(options.training) if options.training else docs
    )


def _dedup_embeddings(embeddings: DataFrame, options: Namespace) -> None:
    """Group similar vectors in a (vec_id, embedding) table and flag one to keep per group."""
    group_similar_embeddings(embeddings, options.threshold).write.parquet(
        options.output
    )


def _dedup_passages(docs: DataFrame, options: Namespace) -> None:
    """Remove passages that already appear in an earlier document."""
    remove_repeated_passages(docs, options.min_words).write.parquet(options.output)


def _dedup_lines(docs: DataFrame, options: Namespace) -> None:
    """Remove lines that are exact or near duplicates of an earlier line."""
    dedup_lines(docs, options.max_edits).write.parquet(options.output)


def _dedup_documents(docs: DataFrame, options: Namespace) -> None:
    """Keep one document from each group of similar SimHash fingerprints."""
    drop_near_duplicates(
        docs, options.shingle_words, options.max_distance
    ).write.parquet(options.output)


def _score(docs: DataFrame, options: Namespace) -> None:
    """Train a language model and compute the log-probability of each document."""
    score_documents(
        docs, train_language_model(_load_training_docs(docs, options))
    ).write.parquet(options.output)


def _filter_languages(docs: DataFrame, options: Namespace) -> None:
    """Train a language classifier on the lang column and keep confidently classified documents."""
    classifier = train_language_classifier(_load_training_docs(docs, options))
    filter_by_language(docs, classifier, options.keep).write.parquet(options.output)


def _decontaminate(docs: DataFrame, options: Namespace) -> None:
    """Drop documents that share n-grams with benchmark items, or remove only the matching spans."""
    cleaner = Decontaminator(
        docs.sparkSession.read.parquet(options.benchmark), options.window_words
    )
    (
        cleaner.remove_spans(docs)
        if options.spans_only
        else cleaner.drop_documents(docs)
    ).write.parquet(options.output)


def _extract_text(pages: DataFrame, options: Namespace) -> None:
    """Extract the main text of each page in a (page_id, url, html) table."""
    extract_main_text(pages).write.parquet(options.output)


def _pack(docs: DataFrame, options: Namespace) -> None:
    """Tokenize the documents and write the token ids of packed training sequences."""
    pieces = materialize(
        tokenize_pieces(docs, options.tokenizer, options.end_id, options.capacity),
        "pieces",
    )
    assemble_sequences(pieces, pack_pieces(pieces, options.capacity)).write.parquet(
        options.output
    )


def _shard(docs: DataFrame, options: Namespace) -> None:
    """Write the documents to shard directories of roughly equal size in bytes."""
    write_shards(
        assign_shards(docs, options.shards, options.slot_map, octet_length("text")),
        options.output,
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m statharbor.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[DataFrame, Namespace], None], **options: dict
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            required=True,
            help="a Parquet table; documents need doc_id and text",
        )
        subparser.add_argument(
            "--output", required=True, help="a location that does not exist yet"
        )
        for option, settings in options.items():
            subparser.add_argument("--" + option.replace("_", "-"), **settings)

    def numeric_arg(default: float, help_text: str) -> dict:
        return {
            "type": type(default),
            "default": default,
            "help": f"{help_text} (default: {default})",
        }

    def required_arg(help_text: str, arg_type: type = str) -> dict:
        return {"type": arg_type, "required": True, "help": help_text}

    training = {"help": "the documents to learn from (default: the input)"}
    add_command("extract-text", _extract_text)
    add_command(
        "filter-languages",
        _filter_languages,
        training=training,
        keep={"nargs": "+", "help": "(default: all)"},
    )
    add_command("score", _score, training=training)
    add_command(
        "dedup-lines",
        _dedup_lines,
        max_edits=numeric_arg(2, "the edits within which a line is a repeat"),
    )
    add_command(
        "dedup-passages",
        _dedup_passages,
        min_words=numeric_arg(13, "the words in the shortest passage"),
    )
    add_command(
        "dedup-documents",
        _dedup_documents,
        shingle_words=numeric_arg(3, "the words in a shingle"),
        max_distance=numeric_arg(2, "the differing bits up to which fingerprints link"),
    )
    add_command(
        "dedup-embeddings",
        _dedup_embeddings,
        threshold=numeric_arg(0.9, "the cosine from which vectors link"),
    )
    add_command(
        "decontaminate",
        _decontaminate,
        benchmark=required_arg("a Parquet table of (item_id, text)"),
        window_words=numeric_arg(NGRAM_WORDS, "the words in a window"),
        spans_only={
            "action": "store_true",
            "help": "keep every document, without the shared words",
        },
    )
    add_command(
        "pack",
        _pack,
        tokenizer=required_arg("a vocabulary file of the tokenizers library"),
        end_id=required_arg("the token that ends a document", int),
        capacity=numeric_arg(4096, "the tokens in a sequence"),
    )
    add_command(
        "shard",
        _shard,
        shards=required_arg("how many", int),
        slot_map=required_arg("where the map stays between runs"),
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, failing fast if an input is missing or the output already exists."""
    options = build_parser().parse_args(argv)
    spark = spark or build_session()
    input_paths = {
        name: path
        for name in ("input", "training", "benchmark")
        if (path := getattr(options, name, None))
    }
    require_inputs(spark, **input_paths)
    if Location(spark, options.output).exists():
        raise FileExistsError(f"{options.output} exists already")
    with temporary_scratch(spark):
        options.job(spark.read.parquet(options.input), options)
